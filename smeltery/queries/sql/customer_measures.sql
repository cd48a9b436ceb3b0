-- The measures from which customer segments are learned.
SELECT sls_cust_id AS customer_id, DATE '2025-01-01' - max(sls_order_dt) AS recency_days,
       count(DISTINCT sls_order_dt) AS order_days, sum(sls_sales)::BIGINT AS sales_amount
FROM silver_sales
WHERE sls_cust_id IS NOT NULL AND sls_sales > 0 AND sls_order_dt <= DATE '2025-01-01'
GROUP BY sls_cust_id
