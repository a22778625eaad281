-- The stored products with NaN and infinity as null.
SELECT * REPLACE (
    if(isfinite(unit_price), unit_price, NULL) AS unit_price,
    if(isfinite(total), total, NULL) AS total,
    if(isfinite(gross_income), gross_income, NULL) AS gross_income,
    if(isfinite(rating), rating, NULL) AS rating
)
FROM stored_products
