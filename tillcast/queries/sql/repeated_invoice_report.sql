SELECT invoice_id, count(*) AS copies, count(DISTINCT file_id) AS file_count,
    count(DISTINCT [
        branch, city, customer_type, gender, product_line, unit_price, quantity, tax, total,
        date_text, sale_time, payment, cogs, gross_margin_percentage, gross_income, rating
    ]) AS versions,
    min(row_id) AS first_row_id,
    min(row_id) FILTER (usable) AS first_usable_row_id,
    NOT arg_min(usable, row_id) AND bool_or(usable) AS loses_valid_row
FROM {{present_feed}} JOIN (SELECT row_id, usable FROM {{typed_feed}}) USING (row_id)
GROUP BY invoice_id
HAVING count(*) > 1
