SELECT * REPLACE (strftime(sale_date, '%Y-%m-%d') AS sale_date) FROM stored_sales
