WITH filled AS (
    SELECT *, greatest(recent_units, reorder_point) AS allowance, sum(units) OVER (
        PARTITION BY branch, product_line ORDER BY received_date NULLS FIRST, lot_id
    ) AS so_far
    FROM stock_on_hand JOIN {{positions}} USING (branch, product_line)
    WHERE units > 0
)
SELECT lot_id, branch, product_line, recent_units, allowance,
    least(units, so_far - allowance)::BIGINT AS excess_units,
    if(isfinite(unit_cost), excess_units * unit_cost, NULL) AS excess_value,
    (as_of - received_date)::INT AS age_days, if(recent_units > 0, 'slow', 'dead') AS status
FROM filled
WHERE so_far > allowance
