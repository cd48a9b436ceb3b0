SELECT * EXCLUDE (delivered_at, raw_sales, raw_price), TIMESTAMP '2025-01-01' AS dwh_create_date
FROM cleaned_lines
WHERE delivered_at IS NULL
