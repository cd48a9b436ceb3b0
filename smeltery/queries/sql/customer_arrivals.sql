-- When each customer id became known; null for those of the first load.
SELECT cst_id, first(delivered_at ORDER BY delivered_at NULLS FIRST) AS first_delivered_at
FROM ranked_customer_rows
GROUP BY cst_id
