SELECT DISTINCT raw_sales AS old_sls_sales, sls_quantity, raw_price AS old_sls_price,
       sls_sales, sls_price
FROM cleaned_lines
WHERE delivered_at IS NULL
  AND (least(raw_sales, sls_quantity, raw_price) > 0
       AND sls_quantity::BIGINT * raw_price = raw_sales) IS NOT TRUE
ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST
