SELECT cst_id, row_number() OVER (ORDER BY first_delivered_at NULLS FIRST, cst_id) AS customer_key,
       first_delivered_at
FROM customer_arrivals
