WITH totals AS (
    SELECT date_trunc('month', sale_date)::DATE AS month_start, city, branch,
        round(fsum(total_sale), 4) AS revenue
    FROM {{complete_sales}} WHERE city IS NOT NULL AND branch IS NOT NULL GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY month_start, city ORDER BY revenue DESC)::INT AS city_rank,
    rank() OVER (PARTITION BY month_start ORDER BY revenue DESC)::INT AS chain_rank,
    revenue / nullif(round(sum(revenue) OVER (PARTITION BY month_start, city), 4), 0) AS city_share
FROM totals
