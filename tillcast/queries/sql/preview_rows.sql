SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY row_id)::INT AS row_no,
    row_id, invoice_id, sale_date
FROM {{cleaned_files}}
QUALIFY row_no <= 5
