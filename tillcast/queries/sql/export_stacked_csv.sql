SELECT * REPLACE (
    nullif(invoice_id, '') AS invoice_id, nullif(branch, '') AS branch, nullif(city, '') AS city,
    nullif(customer_type, '') AS customer_type, nullif(gender, '') AS gender,
    nullif(product_line, '') AS product_line, nullif(sale_time, '') AS sale_time,
    nullif(payment, '') AS payment, nullif(payment_method, '') AS payment_method,
    nullif(product_name, '') AS product_name
)
FROM (
    SELECT 'products' AS source_table, * FROM stored_products
    UNION ALL BY NAME SELECT 'sales' AS source_table, * FROM stored_sales
    UNION ALL BY NAME SELECT 'inventory' AS source_table, * FROM stored_inventory
)
