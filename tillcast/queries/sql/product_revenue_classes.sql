WITH totals AS (
    SELECT branch, product_line, fsum(total)::DECIMAL(30, 4) AS amount
    FROM {{finite_products}} WHERE branch IS NOT NULL AND product_line IS NOT NULL
    GROUP BY ALL HAVING amount > 0
), ranked AS (
    SELECT *, row_number() OVER ranking::INT AS place, sum(amount) OVER ranking AS running,
        sum(amount) OVER (PARTITION BY branch) AS whole
    FROM totals
    WINDOW ranking AS (PARTITION BY branch ORDER BY amount DESC, product_line)
)
SELECT branch, product_line, amount::DOUBLE AS revenue, place, running / whole AS cumulative_share,
    CASE WHEN running - amount < 0.80 * whole THEN 'A' WHEN running - amount < 0.95 * whole THEN 'B'
        ELSE 'C' END AS revenue_class
FROM ranked
