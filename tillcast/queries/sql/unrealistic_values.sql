WITH measured AS (
    FROM (SELECT * REPLACE (quantity::DOUBLE AS quantity) FROM {{finite_products}})
    UNPIVOT (stored_value FOR field IN (unit_price, quantity))
    WHERE product_line IS NOT NULL AND stored_value > 0
), compared AS (
    SELECT *, count(*) OVER rest AS n, avg(ln(stored_value)) OVER rest AS centre,
        var_pop(ln(stored_value)) OVER rest AS spread
    FROM measured
    WINDOW rest AS (
        PARTITION BY product_line, field
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT invoice_id, sale_date, branch, product_line, field, stored_value,
    exp(centre) AS typical_value,
    (ln(stored_value) - centre) / sqrt((spread * n + 2 * 0.7 * 0.7) / n) AS score
FROM compared
WHERE n >= 2 AND abs(score) > 4
