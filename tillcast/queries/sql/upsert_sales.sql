WITH latest AS (
    SELECT invoice_id, sale_date, quantity AS quantity_sold, total AS total_sale, branch,
        payment AS payment_method, city, customer_type
    FROM {{cleaned_files}}
    WHERE invoice_id <> 'Unknown'
    QUALIFY file_id = max(file_id) OVER (PARTITION BY invoice_id)
), held AS (
    SELECT invoice_id, count(*) AS copies FROM stored_sales GROUP BY ALL
)
SELECT latest.*,
    CASE WHEN copies IS NULL THEN 'inserted'
        WHEN copies = 1
            AND invoice_id IN (SELECT invoice_id FROM (FROM latest INTERSECT FROM stored_sales))
            THEN 'unchanged'
        ELSE 'updated' END AS outcome
FROM latest LEFT JOIN held USING (invoice_id)
UNION ALL
SELECT *, 'kept' FROM stored_sales ANTI JOIN latest USING (invoice_id)
