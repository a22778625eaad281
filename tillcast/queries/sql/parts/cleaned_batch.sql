-- The feed cleaned as one batch.
SELECT * REPLACE (coalesce(invoice_id, 'Unknown') AS invoice_id)
FROM (FROM {{typed_feed}} QUALIFY row_id = min(row_id) OVER (PARTITION BY invoice_id))
WHERE usable
