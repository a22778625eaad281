-- The feed with its missing markers turned into nulls.
SELECT row_id, file_id, received_at,
    CASE WHEN COLUMNS(* EXCLUDE (row_id, file_id, received_at)) NOT IN (
        '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None',
        'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ) THEN COLUMNS(* EXCLUDE (row_id, file_id, received_at)) END
FROM invoice_feed
