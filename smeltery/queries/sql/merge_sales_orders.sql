SELECT * EXCLUDE (raw_sales, raw_price)
FROM cleaned_lines
QUALIFY sls_ord_num IS NULL
     OR delivered_at IS NOT DISTINCT FROM max(delivered_at) OVER (PARTITION BY sls_ord_num)
