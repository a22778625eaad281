WITH totals AS (
    SELECT city, branch, date_trunc('month', sale_date)::DATE AS month_start, total_sale
    FROM {{complete_sales}}
), calendar AS (
    SELECT city, branch,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE, 0
    FROM totals GROUP BY 1, 2
), months AS (
    SELECT city, branch, month_start, round(fsum(total_sale), 4) AS revenue
    FROM (FROM totals UNION ALL FROM calendar) GROUP BY ALL
)
SELECT *, lag(revenue) OVER (PARTITION BY city, branch ORDER BY month_start) AS previous_revenue,
    revenue - previous_revenue AS revenue_change,
    revenue_change / nullif(previous_revenue, 0) AS change_ratio
FROM months
