SELECT row_id, invoice_id, batch.sale_date,
    if(bool_or(batch.sale_date = stored_sales.sale_date), 'both', 'left_only') AS marker,
    count(stored_sales.invoice_id) > 0 AS known_id, min(stored_sales.sale_date) AS stored_date
FROM {{cleaned_batch}} AS batch LEFT JOIN stored_sales USING (invoice_id)
GROUP BY 1, 2, 3
