SELECT *, count(*) AS copies FROM stored_products GROUP BY ALL
