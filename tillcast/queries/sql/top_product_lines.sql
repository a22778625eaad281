WITH totals AS (
    SELECT branch, date_trunc('quarter', sale_date)::DATE AS quarter_start, product_line,
        round(coalesce(fsum(total), 0), 4) AS revenue, sum(quantity)::BIGINT AS units
    FROM {{finite_products}} WHERE branch IS NOT NULL AND product_line IS NOT NULL GROUP BY ALL
)
SELECT branch, quarter_start,
    row_number() OVER (PARTITION BY branch, quarter_start ORDER BY revenue DESC, product_line)::INT
        AS place,
    product_line, revenue, units
FROM totals
QUALIFY place <= 5
