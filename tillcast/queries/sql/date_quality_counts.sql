WITH dates AS (
    SELECT file_id, date_text, sale_date,
        CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND year(try_cast(date_text AS DATE)) BETWEEN 1678 AND 2261
            THEN try_cast(date_text AS DATE) END AS iso_date
    FROM {{typed_feed}}
)
SELECT file_id, count(*) AS row_count, count(sale_date) AS valid_dates,
    count(iso_date) AS iso_dates, count(*) - count(date_text) AS missing_dates,
    row_count - valid_dates - iso_dates - missing_dates AS broken_dates,
    min(coalesce(sale_date, iso_date)) AS first_date,
    max(coalesce(sale_date, iso_date)) AS last_date,
    broken_dates = 0 AS strict_ok, valid_dates > 0 AS usable
FROM dates
GROUP BY file_id
