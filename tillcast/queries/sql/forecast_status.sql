WITH series AS (
    SELECT 'sales' AS forecast_kind, NULL AS product_name,
        count(DISTINCT sale_date) AS observed_days, observed_days AS points,
        max(sale_date) AS last_date, if(points < 24, 'too_short', 'ok') AS status
    FROM {{complete_sales}}
    UNION ALL
    SELECT 'inventory', product_name, count(*), max(restock_date) - min(restock_date) + 1,
        max(restock_date), if(count(*) < 2, 'too_short', 'ok')
    FROM {{product_days}}
    GROUP BY product_name
)
SELECT *, if(observed_days < points, 'non_finite', status) AS status_unfilled FROM series
