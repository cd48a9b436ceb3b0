WITH loaded AS (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS bronze_rows,
           coalesce(sum(raw_sales), 0)::BIGINT AS bronze_amount,
           coalesce(sum(sls_sales), 0)::BIGINT AS silver_amount,
           count(*) FILTER (raw_sales IS DISTINCT FROM sls_sales
                            OR raw_price IS DISTINCT FROM sls_price) AS repaired_rows
    FROM cleaned_lines
    WHERE delivered_at IS NULL
    GROUP BY 1
),
published AS (
    SELECT date_trunc('month', order_date)::DATE AS fact_month, count(*) AS gold_rows,
           coalesce(sum(sales_amount), 0)::BIGINT AS gold_amount,
           coalesce(sum(sales_amount) FILTER (customer_key + product_key IS NULL), 0)::BIGINT
               AS unkeyed_amount
    FROM fact_sales
    GROUP BY 1
)
SELECT * EXCLUDE (fact_month)
FROM loaded JOIN published ON order_month IS NOT DISTINCT FROM fact_month
