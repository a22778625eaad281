SELECT * EXCLUDE (status), on_hand / daily_units AS days_of_cover,
    reorder_point - on_hand AS order_units,
    if(on_hand < forecast_units, 'stockout', 'low') AS urgency
FROM {{positions}}
WHERE on_hand < reorder_point
