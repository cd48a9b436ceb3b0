SELECT grouping(order_year) = 1 AS all_years, grouping(country) = 1 AS all_countries,
       grouping(category) = 1 AS all_categories, order_year, country, category,
       count(*) AS line_count, count(DISTINCT customer_key) AS customer_count,
       coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM (SELECT *, year(order_date)::INTEGER AS order_year FROM star_lines)
GROUP BY CUBE (order_year, country, category)
