SELECT *, violations = 0 AS passed
FROM (
    SELECT 'customer_fanout', (SELECT count(*) FROM dim_customers), count(*)
    FROM check_join_fanout WHERE dimension = 'dim_customers'
    UNION ALL SELECT 'product_fanout', (SELECT count(*) FROM dim_products), count(*)
    FROM check_join_fanout WHERE dimension = 'dim_products'
    UNION ALL SELECT 'fact_customer_key', (SELECT count(*) FROM fact_sales), count(*)
    FROM check_fact_keys WHERE missing = 'customer'
    UNION ALL SELECT 'fact_product_key', (SELECT count(*) FROM fact_sales), count(*)
    FROM check_fact_keys WHERE missing = 'product'
) AS counts (check_name, rows_checked, violations)
