-- The stored sales that have a date and a finite total.
FROM stored_sales WHERE sale_date IS NOT NULL AND isfinite(total_sale)
