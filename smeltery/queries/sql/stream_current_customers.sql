SELECT * EXCLUDE (place), count(*) OVER (PARTITION BY cst_id) AS rows_seen
FROM ranked_customer_rows
WHERE delivered_at IS NOT NULL
QUALIFY place = min(place) OVER (PARTITION BY cst_id)
