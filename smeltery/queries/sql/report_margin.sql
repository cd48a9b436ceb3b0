SELECT date_trunc('month', sls_order_dt)::DATE AS order_month,
       upper(rtrim(cat_id, ' ')) AS category_id,
       count(*) AS line_count, count(*) FILTER (prd_cost = 0) AS zero_cost_lines,
       sum(sls_sales)::BIGINT AS sales_amount,
       sum(sls_quantity::BIGINT * prd_cost)::BIGINT AS cost_amount,
       sales_amount - cost_amount AS margin_amount,
       margin_amount / nullif(sales_amount, 0) AS margin_rate
FROM sales_with_product_version
WHERE prd_start_dt IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL
GROUP BY 1, 2
