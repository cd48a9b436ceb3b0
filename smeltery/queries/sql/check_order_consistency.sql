SELECT sls_ord_num, count(*) AS line_count, count(*) - count(DISTINCT s) AS repeated_lines,
       count(DISTINCT [sls_cust_id]) AS customers, count(DISTINCT [sls_order_dt]) AS order_dates,
       count(DISTINCT [sls_ship_dt]) AS ship_dates, count(DISTINCT [sls_due_dt]) AS due_dates
FROM silver_sales AS s
WHERE sls_ord_num IS NOT NULL
GROUP BY sls_ord_num
HAVING repeated_lines > 0 OR greatest(customers, order_dates, ship_dates, due_dates) > 1
