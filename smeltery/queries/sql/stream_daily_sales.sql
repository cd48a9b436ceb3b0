SELECT sls_order_dt AS order_date, count(*) AS line_count,
       coalesce(sum(sls_quantity), 0)::BIGINT AS quantity,
       coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount,
       count(*) FILTER (delivered_at::DATE - sls_order_dt > 3) AS late_lines
FROM merge_sales_orders
WHERE delivered_at IS NOT NULL
GROUP BY 1
