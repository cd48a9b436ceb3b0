WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS line_count,
           count(DISTINCT order_number) AS order_count,
           count(DISTINCT customer_key) AS customer_count,
           coalesce(sum(quantity), 0)::BIGINT AS quantity,
           coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY 1
)
SELECT m.*,
       (sum(m.sales_amount) OVER (PARTITION BY year(m.order_month) ORDER BY m.order_month))::BIGINT
           AS year_to_date_amount,
       p.sales_amount AS previous_month_amount, y.sales_amount AS previous_year_amount
FROM months AS m
LEFT JOIN months AS p ON p.order_month = m.order_month - INTERVAL 1 MONTH
LEFT JOIN months AS y ON y.order_month = m.order_month - INTERVAL 12 MONTH
