WITH sold AS (
    FROM stored_products WHERE branch IS NOT NULL AND product_line IS NOT NULL
), totals AS (
    SELECT branch, product_line, date_trunc('week', sale_date) AS monday, sum(quantity) AS units
    FROM sold GROUP BY ALL
), calendar AS (
    SELECT branch, product_line, unnest(range(
        min(monday), (SELECT date_trunc('week', max(sale_date) + 1) FROM sold), INTERVAL 7 DAY
    )) AS monday
    FROM totals GROUP BY 1, 2
), weeks AS (
    SELECT branch, product_line, coalesce(units, 0)::BIGINT AS demand,
        cume_dist() OVER (PARTITION BY branch, product_line ORDER BY demand) AS covered
    FROM calendar LEFT JOIN totals USING (branch, product_line, monday)
), targets AS (
    SELECT *, min(demand) FILTER (covered >= 0.95) OVER (PARTITION BY branch, product_line)
        AS target_units
    FROM weeks
)
SELECT branch, product_line, count(*)::INT AS history_weeks, avg(demand) AS mean_units,
    max(demand) AS peak_units, target_units,
    (count(*) FILTER (demand > target_units))::INT AS short_weeks,
    sum(greatest(demand - target_units, 0))::BIGINT AS short_units
FROM targets
GROUP BY branch, product_line, target_units
