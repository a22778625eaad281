SELECT * REPLACE (
    nullif(invoice_id, '') AS invoice_id, nullif(branch, '') AS branch, nullif(city, '') AS city,
    nullif(customer_type, '') AS customer_type, nullif(gender, '') AS gender,
    nullif(product_line, '') AS product_line, nullif(sale_time, '') AS sale_time,
    nullif(payment, '') AS payment
)
FROM stored_products
