WITH judged AS (
    SELECT row_id, nullif(min(row_id) OVER (PARTITION BY invoice_id), row_id) AS first_row_id,
        CASE WHEN first_row_id IS NOT NULL THEN 'repeated'
            WHEN sale_date IS NULL THEN 'invalid_date'
            WHEN unit_price IS NULL OR unit_price < 0 THEN 'invalid_price'
            WHEN quantity IS NULL OR quantity < 0 THEN 'invalid_quantity' END AS reason
    FROM {{typed_feed}}
)
SELECT row_id, file_id, reason, first_row_id, invoice_id, date_text, unit_price, quantity
FROM invoice_feed JOIN judged USING (row_id)
WHERE reason IS NOT NULL
