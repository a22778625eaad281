SELECT branch, date_trunc('month', sale_date)::DATE AS month_start, count(*) AS invoices,
    avg(lag_days) AS mean_lag_days,
    list(lag_days ORDER BY lag_days)[(count(*) + 1) // 2] AS median_lag_days,
    list(lag_days ORDER BY lag_days)[(count(*) * 95 + 99) // 100] AS p95_lag_days,
    max(lag_days) AS max_lag_days, count(*) FILTER (lag_days < 0) AS future_dated
FROM (SELECT *, (received_at::DATE - sale_date)::INT AS lag_days FROM {{cleaned_batch}})
GROUP BY 1, 2
