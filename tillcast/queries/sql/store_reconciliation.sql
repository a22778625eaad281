WITH store AS (
    SELECT 'products' AS source, invoice_id, sale_date, quantity FROM stored_products
    UNION ALL SELECT 'sales', invoice_id, sale_date, quantity_sold FROM stored_sales
    UNION ALL SELECT 'inventory', invoice_id, restock_date, stock_quantity FROM stored_inventory
)
SELECT invoice_id, count(*) FILTER (source = 'products') AS product_rows,
    count(*) FILTER (source = 'sales') AS sales_rows,
    count(*) FILTER (source = 'inventory') AS inventory_rows,
    count(DISTINCT [sale_date]) > 1 AS dates_differ,
    count(DISTINCT [quantity]) > 1 AS quantities_differ
FROM store
GROUP BY invoice_id
HAVING [product_rows, sales_rows, inventory_rows] <> [1, 1, 1] OR dates_differ OR quantities_differ
