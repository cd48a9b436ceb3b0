SELECT country, year(order_date)::INTEGER AS order_year, count(*) AS line_count,
       sum(delay)::BIGINT / count(*) AS avg_days,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS median_days,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_days,
       count(*) FILTER (shipping_date > due_date) AS after_due_lines
FROM (SELECT *, (shipping_date - order_date)::INTEGER AS delay FROM star_lines)
WHERE delay >= 0
GROUP BY 1, 2
