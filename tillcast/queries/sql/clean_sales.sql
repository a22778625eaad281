SELECT row_id, invoice_id, branch, city, customer_type, gender, product_line, unit_price, quantity,
    tax, total, sale_date, sale_time, payment, cogs, gross_margin_percentage, gross_income, rating
FROM {{cleaned_batch}}
