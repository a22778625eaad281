SELECT branch, sale_date, count(*) AS invoices, fsum(total_sale) AS revenue,
    count(*) FILTER (is_added) AS added_invoices,
    CASE WHEN bool_and(is_added) THEN 'inserted' WHEN bool_or(is_added) THEN 'updated'
        ELSE 'kept' END AS outcome
FROM {{loaded_sales}}
WHERE sale_date IS NOT NULL AND isfinite(total_sale)
GROUP BY 1, 2
