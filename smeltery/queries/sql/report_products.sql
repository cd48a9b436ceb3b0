SELECT *, sales_amount / nullif(quantity, 0) AS avg_price, rank() OVER best_first AS sales_rank,
       sum(sales_amount) OVER best_first / nullif(sum(sales_amount) OVER (), 0) AS cumulative_share
FROM (
    SELECT product_key, product_number, category, count(DISTINCT order_number) AS order_count,
           count(DISTINCT customer_key) AS customer_count,
           coalesce(sum(quantity), 0)::BIGINT AS quantity,
           coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM dim_products
    LEFT JOIN fact_sales USING (product_key)
    GROUP BY 1, 2, 3
)
WINDOW best_first AS (ORDER BY sales_amount DESC)
