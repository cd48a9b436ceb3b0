SELECT listed AS country, year(order_date)::INTEGER AS order_year, order_number, order_date,
       customer_id, product_number, category, sales_amount, quantity
FROM star_lines
JOIN unnest(['Germany', 'Norway', 'United States']) AS l (listed) ON upper(listed) = upper(country)
