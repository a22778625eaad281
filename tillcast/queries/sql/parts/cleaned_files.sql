-- Each file of the feed cleaned on its own.
SELECT * REPLACE (coalesce(invoice_id, 'Unknown') AS invoice_id)
FROM (FROM {{typed_feed}} QUALIFY row_id = min(row_id) OVER (PARTITION BY file_id, invoice_id))
WHERE usable
