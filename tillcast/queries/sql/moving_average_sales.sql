SELECT *,
    if(count(*) OVER week = 7, avg(revenue) OVER week, NULL) AS mean_7_days,
    if(count(*) OVER four_weeks = 28, avg(revenue) OVER four_weeks, NULL) AS mean_28_days
FROM {{branch_days}}
WINDOW week AS (PARTITION BY branch ORDER BY sale_date ROWS 6 PRECEDING),
    four_weeks AS (PARTITION BY branch ORDER BY sale_date ROWS 27 PRECEDING)
