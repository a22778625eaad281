WITH totals AS (
    SELECT branch, date_trunc('month', sale_date)::DATE AS month_start, fsum(total_sale) AS amount
    FROM {{complete_sales}} WHERE branch IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT branch,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM totals GROUP BY branch
), months AS (
    SELECT branch, month_start, round(coalesce(amount, 0), 4) AS revenue,
        round(sum(coalesce(amount, 0)) OVER this_year, 4) AS year_to_date
    FROM calendar LEFT JOIN totals USING (branch, month_start)
    WINDOW this_year AS (PARTITION BY branch, year(month_start) ORDER BY month_start)
)
SELECT months.*, earlier.year_to_date AS prior_year_to_date,
    months.year_to_date / nullif(earlier.year_to_date, 0) AS prior_year_ratio
FROM months LEFT JOIN months AS earlier
    ON months.branch = earlier.branch AND months.month_start = earlier.month_start + INTERVAL 1 YEAR
