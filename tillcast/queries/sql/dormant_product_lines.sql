WITH sold AS (
    SELECT branch, product_line, sale_date FROM stored_products
    WHERE branch IS NOT NULL AND product_line IS NOT NULL
    GROUP BY ALL HAVING sum(quantity) > 0
), branches AS (
    SELECT branch, max(sale_date) AS traded_until FROM sold GROUP BY branch
)
SELECT branch, product_line, count(*) AS demand_days, max(sale_date) AS last_date,
    (last_date - min(sale_date)) / (demand_days - 1) AS mean_wait,
    (max(traded_until) - last_date)::INT AS silent_days
FROM sold JOIN branches USING (branch)
GROUP BY 1, 2
HAVING demand_days >= 5
    AND pow(1 + silent_days / (last_date - min(sale_date)), 1 - demand_days) < 0.005
