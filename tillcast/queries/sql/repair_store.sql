WITH chosen AS (
    SELECT DISTINCT ON (invoice_id) * FROM stored_products
    ORDER BY sale_date, quantity, if(isfinite(total), total, NULL), branch, product_line
)
SELECT 'sales' AS target, invoice_id, sale_date, quantity, total, branch, NULL AS product_line
FROM chosen ANTI JOIN stored_sales USING (invoice_id)
UNION ALL
SELECT 'inventory', invoice_id, sale_date, quantity, NULL, NULL, product_line
FROM chosen ANTI JOIN stored_inventory USING (invoice_id)
