WITH store AS (
    SELECT target, invoice_id, sale_date, quantity, true AS is_added FROM {{added_rows}}
    UNION ALL SELECT 'products', invoice_id, sale_date, quantity, false FROM stored_products
    UNION ALL SELECT 'sales', invoice_id, sale_date, quantity_sold, false FROM stored_sales
    UNION ALL
    SELECT 'inventory', invoice_id, restock_date, stock_quantity, false FROM stored_inventory
)
SELECT target, date_trunc('month', sale_date)::DATE AS month_start, count(*) AS row_count,
    count(DISTINCT invoice_id) AS invoices, coalesce(sum(quantity), 0)::BIGINT AS units,
    count(*) FILTER (is_added) AS added_rows
FROM store
GROUP BY 1, 2
