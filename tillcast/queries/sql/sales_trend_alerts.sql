WITH judged AS (
    SELECT *, avg(revenue) OVER baseline AS baseline_mean,
        stddev_samp(revenue) OVER baseline AS baseline_stddev
    FROM (SELECT branch, sale_date, round(revenue, 4) AS revenue FROM {{branch_days}})
    WINDOW baseline AS (
        PARTITION BY branch ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER baseline = 28 AND min(revenue) OVER baseline < max(revenue) OVER baseline
)
SELECT *, (revenue - baseline_mean) / baseline_stddev AS score,
    if(score > 0, 'high', 'low') AS direction
FROM judged
WHERE round(abs(score), 6) > 3
