-- Every feed row with its fields read as their types.
WITH numerals AS (
    SELECT * EXCLUDE (
            unit_price, quantity, tax, total, cogs, gross_margin_percentage, gross_income, rating
        ),
        try_cast(regexp_extract(
            COLUMNS('^(unit_price|quantity|tax|total|cogs|gross_.*|rating)$'),
            '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
        ) AS DOUBLE).nullif('inf'::DOUBLE).nullif('-inf'::DOUBLE)
    FROM {{present_feed}}
), typed AS (
    SELECT * REPLACE (
            CASE WHEN quantity = floor(quantity) THEN try_cast(quantity AS BIGINT) END AS quantity
        ),
        CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            AND year(try_strptime(date_text, '%m/%d/%Y')) BETWEEN 1678 AND 2261
            THEN try_strptime(date_text, '%m/%d/%Y')::DATE END AS sale_date
    FROM numerals
)
SELECT *, coalesce(unit_price >= 0 AND quantity >= 0, false) AS sound_values,
    sale_date IS NOT NULL AND sound_values AS usable
FROM typed
