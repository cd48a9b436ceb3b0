SELECT sls_ord_num, upper(rtrim(sls_prd_key, ' ')) AS product_number, sls_order_dt, sls_price,
       median(sls_price) OVER (PARTITION BY product_number) AS median_price
FROM silver_sales
WHERE sls_prd_key IS NOT NULL AND sls_price > 0
QUALIFY sls_price > 5 * median_price OR 5 * sls_price < median_price
