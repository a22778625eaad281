WITH located AS (
    SELECT DISTINCT ON (invoice_id) * FROM stored_sales ORDER BY sale_date, city, branch
), facts AS (
    SELECT city, branch, sale_date AS day, total_sale FROM {{complete_sales}}
    UNION ALL BY NAME
    SELECT city, branch, restock_date AS day, stock_quantity AS moved, product_name
    FROM stored_inventory LEFT JOIN located USING (invoice_id) WHERE restock_date IS NOT NULL
), dated AS (
    SELECT *, date_trunc(grain, day)::DATE AS period_start
    FROM facts, unnest(['day', 'week', 'month', 'quarter', 'year']) grains(grain)
), calendar AS (
    SELECT grain, city, branch, unnest(generate_series(
        min(period_start), max(period_start), ('1 ' || grain)::INTERVAL
    ))::DATE AS period_start
    FROM dated GROUP BY 1, 2, 3
), totals AS (
    SELECT grain, city, branch, period_start, round(coalesce(fsum(total_sale), 0), 4) AS revenue,
        coalesce(sum(moved), 0)::BIGINT AS stock_quantity, count(DISTINCT product_name) AS products
    FROM (FROM dated UNION ALL BY NAME FROM calendar) GROUP BY ALL
)
SELECT grain, city, branch, period_start,
    revenue, revenue - lag(revenue) OVER earlier AS revenue_change,
    stock_quantity, stock_quantity - lag(stock_quantity) OVER earlier AS stock_change, products
FROM totals
WINDOW earlier AS (PARTITION BY grain, city, branch ORDER BY period_start)
