SELECT grouping(customer_type, gender, payment)::INT AS rolled_up, customer_type, gender, payment,
    count(*) AS row_count, coalesce(fsum(total), 0) AS revenue, avg(total) AS mean_total,
    avg(rating) AS mean_rating
FROM {{finite_products}}
GROUP BY CUBE (customer_type, gender, payment)
HAVING count(*) > 0
