SELECT row_id, typed.invoice_id, raw.date_text,
    CASE WHEN regexp_full_match(raw.date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND year(try_cast(raw.date_text AS DATE)) BETWEEN 1678 AND 2261
        THEN try_cast(raw.date_text AS DATE) END AS recovered_date
FROM {{typed_feed}} AS typed JOIN invoice_feed AS raw USING (row_id)
QUALIFY row_id = min(row_id) OVER (PARTITION BY typed.invoice_id) AND sale_date IS NULL
