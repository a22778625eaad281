WITH days AS {{product_days}}, totals AS (
    SELECT product_name, date_trunc('month', restock_date)::DATE AS month_start, sum(units) AS units
    FROM days GROUP BY ALL
), calendar AS (
    SELECT product_name, unnest(range(
        min(month_start), (SELECT date_trunc('month', max(restock_date) + 1) FROM days),
        INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM totals GROUP BY product_name
), months AS (
    SELECT product_name, month_start, coalesce(units, 0)::BIGINT AS units
    FROM calendar LEFT JOIN totals USING (product_name, month_start)
    QUALIFY count(*) OVER (PARTITION BY product_name) >= 24
), trends AS (
    SELECT *, sum(units) OVER (in_order ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) / 12
        + (lag(units, 6) OVER in_order + lead(units, 6) OVER in_order) / 24 AS trend
    FROM months
    WINDOW in_order AS (PARTITION BY product_name ORDER BY month_start)
), seasons AS (
    SELECT product_name, month(month_start) AS month_no,
        avg(units - trend) - avg(avg(units - trend)) OVER (PARTITION BY product_name) AS season
    FROM trends GROUP BY 1, 2
)
SELECT trends.*, season, units - trend - season AS remainder
FROM trends JOIN seasons
    ON trends.product_name = seasons.product_name AND month(month_start) = month_no
