SELECT *
FROM (
    SELECT * EXCLUDE (dwh_create_date), concat_ws(',',
        if(list_count([sls_order_dt, sls_ship_dt, sls_due_dt]) < 3, 'date_missing', NULL),
        if(sls_order_dt > least(sls_ship_dt, sls_due_dt) OR sls_ship_dt > sls_due_dt,
           'date_order', NULL),
        if(least(sls_sales, sls_quantity, sls_price) > 0 AND sls_quantity * sls_price = sls_sales,
           NULL, 'measures'),
        if(upper(rtrim(sls_prd_key, ' '))
               IN (SELECT upper(rtrim(prd_key, ' ')) FROM silver_products), NULL, 'product'),
        if(sls_cust_id IN (SELECT cst_id FROM silver_customers), NULL, 'customer')) AS reasons
    FROM silver_sales
)
WHERE reasons <> ''
