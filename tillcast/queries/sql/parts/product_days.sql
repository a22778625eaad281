-- Units per product and date.
SELECT product_name, restock_date, coalesce(sum(stock_quantity), 0)::BIGINT AS units
FROM stored_inventory
WHERE product_name IS NOT NULL AND restock_date IS NOT NULL
GROUP BY ALL
