SELECT invoice_id, sale_date, quantity AS quantity_sold, total AS total_sale, branch,
    payment AS payment_method, city, customer_type, quantity AS stock_quantity,
    sale_date AS restock_date, product_line AS product_name, quantity
FROM {{cleaned_batch}}
QUALIFY row_id = min(row_id) OVER (PARTITION BY invoice_id)
