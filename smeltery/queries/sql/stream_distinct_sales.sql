SELECT * EXCLUDE (delivered_at), min(delivered_at) AS first_delivered_at
FROM crm_sales_delta
GROUP BY ALL
