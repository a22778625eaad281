SELECT
    CASE grouping(city, branch) WHEN 0 THEN 'branch' WHEN 1 THEN 'city' ELSE 'all' END
        AS location_level,
    if(grouping(product_line) = 0, 'line', 'all') AS product_level,
    CASE grouping(year_start, month_start) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END
        AS period_level,
    city, branch, product_line, coalesce(month_start, year_start) AS period_start,
    coalesce(fsum(total), 0) AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units,
    count(DISTINCT invoice_id) AS invoices
FROM (
    SELECT *, date_trunc('year', sale_date)::DATE AS year_start,
        date_trunc('month', sale_date)::DATE AS month_start
    FROM {{finite_products}}
)
GROUP BY ROLLUP (city, branch), ROLLUP (product_line), ROLLUP (year_start, month_start)
HAVING count(*) > 0
