WITH published AS (
    SELECT 'dim_customers' AS object_name, count(*) AS row_count,
           sum(list_count([unpack(COLUMNS(*)::VARCHAR)])) AS filled, 10 AS width,
           count(DISTINCT customer_key) AS customer_keys, NULL AS product_keys, NULL AS total_amount
    FROM dim_customers
    UNION ALL
    SELECT 'dim_products', count(*), sum(list_count([unpack(COLUMNS(*)::VARCHAR)])), 11,
           NULL, count(DISTINCT product_key), NULL
    FROM dim_products
    UNION ALL
    SELECT 'fact_sales', count(*), sum(list_count([unpack(COLUMNS(*)::VARCHAR)])), 9,
           count(DISTINCT customer_key), count(DISTINCT product_key),
           coalesce(sum(sales_amount), 0)::BIGINT
    FROM fact_sales
)
SELECT object_name, row_count, (row_count * width - coalesce(filled, 0))::BIGINT AS null_values,
       customer_keys, product_keys, total_amount
FROM published
