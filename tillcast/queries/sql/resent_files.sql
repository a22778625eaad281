WITH files AS (
    SELECT file_id, list_sort(list([
        invoice_id, branch, city, customer_type, gender, product_line, unit_price, quantity, tax,
        total, date_text, sale_time, payment, cogs, gross_margin_percentage, gross_income, rating
    ])) AS records
    FROM invoice_feed GROUP BY file_id
)
SELECT file_id, min(file_id) OVER (PARTITION BY records) AS first_file_id, len(records) AS row_count
FROM files
QUALIFY file_id > first_file_id
