SELECT * EXCLUDE (stage, delivered_at), TIMESTAMP '2025-01-01' AS dwh_create_date
FROM product_versions
WHERE stage = 'first'
