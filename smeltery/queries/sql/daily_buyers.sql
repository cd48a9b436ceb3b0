-- The true buyers of each day, which the daily sketches summarise.
SELECT sls_order_dt AS order_date, list(DISTINCT sls_cust_id) AS buyers
FROM silver_sales
WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL
GROUP BY ALL
