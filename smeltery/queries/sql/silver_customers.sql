SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date,
       TIMESTAMP '2025-01-01' AS dwh_create_date
FROM ranked_customer_rows
WHERE delivered_at IS NULL
QUALIFY place = min(place) OVER (PARTITION BY cst_id)
