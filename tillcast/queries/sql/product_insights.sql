SELECT product_line, coalesce(fsum(total), 0) AS revenue,
    coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(fsum(gross_income), 0) AS gross_income,
    avg(unit_price) AS mean_unit_price, avg(rating) AS mean_rating,
    count(DISTINCT invoice_id) AS invoices, count(DISTINCT branch) AS branches,
    min(sale_date) AS first_sale, max(sale_date) AS last_sale
FROM {{finite_products}}
GROUP BY product_line
