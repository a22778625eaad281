WITH located AS (
    SELECT DISTINCT ON (invoice_id) * FROM stored_sales ORDER BY sale_date, city, branch
)
SELECT product_name, city, branch, date_trunc('month', restock_date)::DATE AS month_start,
    coalesce(sum(stock_quantity), 0)::BIGINT AS stock_quantity, count(*) AS row_count,
    count(*) - count(located.invoice_id) AS unmatched_rows
FROM stored_inventory LEFT JOIN located USING (invoice_id)
WHERE restock_date IS NOT NULL
GROUP BY 1, 2, 3, 4
