-- The sales table after loading the feed as one batch.
SELECT *, false AS is_added FROM stored_sales
UNION ALL
SELECT invoice_id, sale_date, quantity, total, branch, payment, city, customer_type, true
FROM {{added_rows}}
WHERE target = 'sales'
