WITH texts AS (
    FROM {{present_feed}} UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (COLUMNS(* EXCLUDE (row_id, file_id, received_at)))
    )
), readings AS (
    FROM (
        SELECT row_id, epoch(sale_date) AS date_text,
            COLUMNS('^(unit_price|quantity|tax|total|cogs|gross_.*|rating)$')::DOUBLE
        FROM {{typed_feed}}
    ) UNPIVOT INCLUDE NULLS (reading FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT column_name, count(*) - count(raw) AS missing_count,
    count(raw) FILTER (readings.row_id IS NOT NULL AND reading IS NULL) AS unreadable_count,
    count(DISTINCT raw) AS distinct_count, max(length(raw)) AS max_length,
    min(reading) FILTER (column_name <> 'date_text') AS min_value,
    max(reading) FILTER (column_name <> 'date_text') AS max_value
FROM texts LEFT JOIN readings USING (row_id, column_name)
GROUP BY column_name
