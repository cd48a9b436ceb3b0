WITH members AS (
    SELECT sls_cust_id, date_trunc('month', min(sls_order_dt))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', min(sls_order_dt))) AS cohort_size
    FROM silver_sales
    WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
    GROUP BY 1
)
SELECT cohort_month, date_diff('month', cohort_month, sls_order_dt)::INTEGER AS months_since,
       count(DISTINCT sls_cust_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM silver_sales
JOIN members USING (sls_cust_id)
WHERE sls_order_dt IS NOT NULL
GROUP BY 1, 2, 4
