WITH spellings AS (
    SELECT field, spelling, count(*) AS row_count
    FROM stored_products UNPIVOT (spelling FOR field IN (branch, city, product_line))
    GROUP BY ALL
)
SELECT *, first_value(spelling) OVER alike AS usual_spelling,
    first_value(row_count) OVER alike AS usual_rows
FROM spellings
WINDOW alike AS (
    PARTITION BY field, lower(nfc_normalize(trim(spelling, ' '))) ORDER BY row_count DESC, spelling
)
QUALIFY spelling <> usual_spelling
