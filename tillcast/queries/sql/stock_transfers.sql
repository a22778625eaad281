WITH cities AS (
    SELECT DISTINCT ON (branch) branch, city FROM stored_products WHERE city IS NOT NULL
    GROUP BY branch, city ORDER BY count(*) DESC, city
), queues AS (
    SELECT city, product_line, branch, on_hand - reorder_point AS spare,
        sum(abs(spare)) OVER (side ORDER BY abs(spare) DESC, branch) AS last_unit,
        last_unit - abs(spare) AS units_before, sum(abs(spare)) OVER side AS all_units
    FROM {{positions}} JOIN cities USING (branch)
    WINDOW side AS (PARTITION BY city, product_line, sign(on_hand - reorder_point))
)
SELECT product_line, g.branch AS from_branch, t.branch AS to_branch, city,
    (least(g.last_unit, t.last_unit) - greatest(g.units_before, t.units_before))::BIGINT AS units,
    greatest(t.last_unit - g.all_units, 0)::BIGINT AS still_needed
FROM queues g JOIN queues t USING (city, product_line)
WHERE g.spare > 0 AND t.spare < 0 AND units > 0
