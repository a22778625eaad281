-- Each branch's revenue on every day from its first sale to its last.
WITH totals AS (
    SELECT branch, sale_date, fsum(total_sale) AS revenue
    FROM {{complete_sales}} WHERE branch IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT branch,
        unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM totals GROUP BY branch
)
SELECT branch, sale_date, coalesce(revenue, 0) AS revenue
FROM calendar LEFT JOIN totals USING (branch, sale_date)
