WITH days AS {{product_days}}, calendar AS (
    SELECT product_name,
        unnest(generate_series(min(restock_date), max(restock_date), INTERVAL 1 DAY))::DATE
            AS restock_date
    FROM days GROUP BY product_name
)
SELECT product_name, restock_date, units AS stock_quantity
FROM calendar LEFT JOIN days USING (product_name, restock_date)
