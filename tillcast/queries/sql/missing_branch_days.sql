WITH trading AS (
    SELECT DISTINCT branch, sale_date FROM stored_sales
    WHERE branch IS NOT NULL AND sale_date IS NOT NULL
), calendar AS (
    SELECT branch, unnest(generate_series(
        min(sale_date), (SELECT max(sale_date) FROM trading), INTERVAL 1 DAY
    ))::DATE AS sale_date
    FROM trading GROUP BY branch
), silent AS (
    SELECT *, sale_date - row_number() OVER (PARTITION BY branch ORDER BY sale_date)::INT AS run,
        sale_date IN (SELECT sale_date FROM trading) AS chain_open
    FROM calendar ANTI JOIN trading USING (branch, sale_date)
)
SELECT branch, min(sale_date) AS gap_start, max(sale_date) AS gap_end, count(*)::INT AS gap_days,
    (count(*) FILTER (chain_open))::INT AS chain_open_days,
    gap_end = (SELECT max(sale_date) FROM trading) AS ongoing
FROM silent
GROUP BY branch, run
