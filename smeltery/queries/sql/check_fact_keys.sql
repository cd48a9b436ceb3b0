SELECT 'customer' AS missing, * FROM fact_sales ANTI JOIN dim_customers USING (customer_key)
UNION ALL
SELECT 'product', * FROM fact_sales ANTI JOIN dim_products USING (product_key)
