SELECT gender, marital_status,
       if(order_date >= birthdate,
          (strftime(order_date, '%Y%m%d')::INT - strftime(birthdate, '%Y%m%d')::INT) // 100000 * 10,
          NULL) AS age_band,
       count(DISTINCT customer_key) AS customer_count,
       coalesce(sum(sales_amount) FILTER (product_line = 'Mountain'), 0)::BIGINT AS mountain_amount,
       coalesce(sum(sales_amount) FILTER (product_line = 'Road'), 0)::BIGINT AS road_amount,
       coalesce(sum(sales_amount) FILTER (product_line = 'Touring'), 0)::BIGINT AS touring_amount,
       coalesce(sum(sales_amount) FILTER (product_line = 'Other Sales'), 0)::BIGINT
           AS other_sales_amount,
       coalesce(sum(sales_amount) FILTER (product_line = 'n/a' OR product_key IS NULL), 0)::BIGINT
           AS unknown_amount
FROM star_lines
WHERE customer_key IS NOT NULL
GROUP BY 1, 2, 3
