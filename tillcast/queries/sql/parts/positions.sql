-- Stock, demand and reorder point of each branch and product line.
WITH clock AS (
    SELECT max(sale_date) AS as_of FROM stored_products
), days AS (
    SELECT branch, product_line, as_of - sale_date AS age, sum(quantity) AS units
    FROM stored_products, clock WHERE branch IS NOT NULL AND product_line IS NOT NULL GROUP BY ALL
), sold AS (
    SELECT branch, product_line, sum(units) FILTER (age < 91) AS recent,
        min(age) FILTER (units > 0) AS silent, max(age) FILTER (units > 0) AS first,
        pow(1 + silent / nullif(first - silent, 0), 1 - count(*) FILTER (units > 0)) AS chance,
        (1 - pow(0.5, greatest(first + 1, 7) / 21)) / (1 - pow(0.5, 1 / 21)) AS weight,
        sum(units * pow(0.5, age / 21)) FILTER (units > 0) / weight AS mean,
        sum(units * units * pow(0.5, age / 21)) FILTER (units > 0) / weight AS square
    FROM days GROUP BY 1, 2
), stock AS (
    SELECT branch, product_line, sum(units) AS held FROM stock_on_hand
    WHERE branch IS NOT NULL AND product_line IS NOT NULL AND units > 0 GROUP BY ALL
), leads AS (
    SELECT branch, product_line, min(lead_days) AS fastest FROM supplier_lead_times
    WHERE lead_days > 0 GROUP BY ALL
)
SELECT branch, product_line, (FROM clock) AS as_of,
    CASE WHEN silent IS NULL THEN 'unsold' WHEN silent >= 91 OR chance < 0.05 THEN 'stopped'
        ELSE 'selling' END AS status,
    coalesce(held, 0)::BIGINT AS on_hand, coalesce(recent, 0)::BIGINT AS recent_units,
    if(status = 'selling', mean, 0) AS daily_units, coalesce(fastest, 14) AS lead_days,
    daily_units * lead_days AS forecast_units,
    if(status = 'selling', 1.645 * sqrt(round(greatest(square - mean * mean, 0), 9) * lead_days), 0)
        AS safety_units,
    ceil(round(forecast_units + safety_units, 6))::BIGINT AS reorder_point
FROM sold FULL JOIN stock USING (branch, product_line) LEFT JOIN leads USING (branch, product_line)
