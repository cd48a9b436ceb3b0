SELECT customer_key, customer_id, country,
       (2025 - year(birthdate) - if(dayofyear(birthdate) > 1, 1, 0))::INTEGER AS age,
       count(f.customer_key) AS line_count, count(DISTINCT order_number) AS order_count,
       count(DISTINCT product_key) AS product_count,
       coalesce(sum(f.quantity), 0)::BIGINT AS quantity,
       coalesce(sum(f.sales_amount), 0)::BIGINT AS sales_amount,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       (DATE '2025-01-01' - last_order_date)::INTEGER AS recency_days,
       coalesce(sum(f.sales_amount), 0)::BIGINT / nullif(order_count, 0) AS avg_order_value
FROM dim_customers
LEFT JOIN fact_sales AS f USING (customer_key)
GROUP BY 1, 2, 3, 4
