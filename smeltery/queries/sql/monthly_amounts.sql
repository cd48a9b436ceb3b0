-- The sorted line amounts of each month, whose percentiles are estimated.
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month,
       list(sls_sales ORDER BY sls_sales) AS amounts
FROM silver_sales
WHERE sls_sales IS NOT NULL
GROUP BY ALL
