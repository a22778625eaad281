SELECT product_name, min(restock_date) AS first_date, max(restock_date) AS last_date,
    count(*)::INT AS observed_days, (last_date - first_date + 1)::INT AS calendar_days,
    calendar_days >= 2 AS enough_history, list(restock_date ORDER BY restock_date) AS dates,
    list(units ORDER BY restock_date) AS units
FROM {{product_days}}
GROUP BY product_name
