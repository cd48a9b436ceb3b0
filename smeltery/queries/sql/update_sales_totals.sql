WITH totals AS (
    SELECT at_end, date_trunc('month', sls_order_dt)::DATE AS order_month,
           upper(rtrim(sls_prd_key, ' ')) AS product_number, count(*) AS line_count,
           coalesce(sum(sls_quantity), 0)::BIGINT AS quantity,
           coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
    FROM (SELECT false AS at_end, * FROM silver_sales
          UNION ALL BY NAME SELECT true AS at_end, * FROM merge_sales_orders)
    GROUP BY 1, 2, 3
)
SELECT e.* EXCLUDE (at_end),
       CASE WHEN s.line_count IS NULL THEN 'new'
            WHEN (s.line_count, s.quantity, s.sales_amount)
                 = (e.line_count, e.quantity, e.sales_amount) THEN 'same'
            ELSE 'changed' END AS outcome
FROM (SELECT * FROM totals WHERE at_end) AS e
LEFT JOIN (SELECT * FROM totals WHERE NOT at_end) AS s
       ON s.order_month IS NOT DISTINCT FROM e.order_month
      AND s.product_number IS NOT DISTINCT FROM e.product_number
