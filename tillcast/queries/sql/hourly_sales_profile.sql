WITH hours AS (
    SELECT branch, isodow(sale_date)::INT AS weekday_no,
        CASE WHEN regexp_full_match(sale_time, '[0-9]{1,2}(:[0-5][0-9]){1,2}')
            AND try_cast(split_part(sale_time, ':', 1) AS INT) < 24
            THEN try_cast(split_part(sale_time, ':', 1) AS INT) END AS sale_hour,
        count(*) AS row_count, coalesce(fsum(total), 0) AS revenue
    FROM {{finite_products}} GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY branch) AS row_share FROM hours
