-- The cleaned rows that loading the feed as one batch adds to each target table.
WITH fresh AS (FROM {{cleaned_batch}} ANTI JOIN stored_sales USING (invoice_id, sale_date))
SELECT 'products' AS target, * FROM fresh ANTI JOIN stored_products USING (invoice_id, sale_date)
QUALIFY row_id = min(row_id) OVER (PARTITION BY invoice_id, sale_date)
UNION ALL
SELECT 'sales', * FROM fresh ANTI JOIN stored_sales USING (invoice_id)
QUALIFY row_id = min(row_id) OVER (PARTITION BY invoice_id)
UNION ALL
SELECT 'inventory', * FROM fresh ANTI JOIN stored_inventory USING (invoice_id)
QUALIFY row_id = min(row_id) OVER (PARTITION BY invoice_id)
