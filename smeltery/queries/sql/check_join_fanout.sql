SELECT dimension, customer_id, product_number, count(*) AS row_count
FROM (
    SELECT 'dim_customers' AS dimension, customer_id, NULL AS product_number FROM dim_customers
    UNION ALL SELECT 'dim_products', NULL, upper(rtrim(product_number, ' ')) FROM dim_products
)
GROUP BY ALL
HAVING row_count > 1
