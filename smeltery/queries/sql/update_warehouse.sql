WITH merged_customers AS (
    SELECT row_number() OVER (ORDER BY cst_id, cntry NULLS FIRST, gender, bdate NULLS FIRST)
               AS customer_key, *
    FROM (
        SELECT cst_id, cntry, cst_marital_status, bdate,
               coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender
        FROM merge_customers
        LEFT JOIN silver_demographics AS d ON upper(rtrim(d.cid, ' ')) = upper(rtrim(cst_key, ' '))
        LEFT JOIN silver_locations AS l ON upper(rtrim(l.cid, ' ')) = upper(rtrim(cst_key, ' '))
    )
)
SELECT sls_ord_num AS order_number, product_key, customer_key, sls_order_dt AS order_date,
       sls_ship_dt AS shipping_date, sls_due_dt AS due_date, sls_sales AS sales_amount,
       sls_quantity AS quantity, sls_price AS price, cst_id AS customer_id, cntry AS country,
       cst_marital_status AS marital_status, gender, product_number, category, cost
FROM merge_sales_orders
LEFT JOIN merged_customers ON cst_id = sls_cust_id
LEFT JOIN product_dimensions
    ON stage = 'merged' AND upper(rtrim(product_number, ' ')) = upper(rtrim(sls_prd_key, ' '))
