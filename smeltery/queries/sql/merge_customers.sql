SELECT * EXCLUDE (place),
       CASE WHEN bool_and(delivered_at IS NOT NULL) OVER (PARTITION BY cst_id) THEN 'inserted'
            WHEN delivered_at IS NOT NULL THEN 'updated' ELSE 'kept' END AS outcome
FROM ranked_customer_rows
QUALIFY place = 1
