WITH judged (table_name, fields, failed) AS (
    SELECT 'crm_cust_info', [unpack(COLUMNS(* EXCLUDE (dwh_create_date))::VARCHAR)], [
        if(cst_id IS NULL OR count(*) OVER (PARTITION BY cst_id) > 1, 'customer_id', NULL),
        if(regexp_matches(cst_firstname, '^ | $'), 'first_name_spaces', NULL)]
    FROM silver_customers
    UNION ALL
    SELECT 'crm_prd_info', [unpack(COLUMNS(* EXCLUDE (dwh_create_date))::VARCHAR)], [
        if(prd_id IS NULL OR count(*) OVER (PARTITION BY prd_id) > 1, 'product_id', NULL),
        if(regexp_matches(prd_nm, '^ | $'), 'product_name_spaces', NULL),
        if(prd_cost >= 0, NULL, 'product_cost'),
        if(prd_start_dt > prd_end_dt, 'product_date_order', NULL)]
    FROM silver_products
    UNION ALL
    SELECT 'crm_sales_details', [unpack(COLUMNS(* EXCLUDE (dwh_create_date))::VARCHAR)], [
        if(regexp_matches(sls_ord_num, '^ | $'), 'order_number_spaces', NULL),
        if(sls_order_dt > least(sls_ship_dt, sls_due_dt) OR sls_ship_dt > sls_due_dt,
           'sales_date_order', NULL),
        if(least(sls_sales, sls_quantity, sls_price) > 0 AND sls_quantity * sls_price = sls_sales,
           NULL, 'sales_measures')]
    FROM silver_sales
    UNION ALL
    SELECT 'erp_cust_az12', [cid, bdate::VARCHAR, gen], ['birthdate_range']
    FROM silver_demographics
    WHERE bdate NOT BETWEEN DATE '1926-01-01' AND DATE '2025-01-01'
    UNION ALL
    SELECT 'erp_px_cat_g1v2', [id, cat, subcat, maintenance], ['category_spaces']
    FROM silver_categories
    WHERE list_bool_or([regexp_matches(text, '^ | $') FOR text IN [cat, subcat, maintenance]])
)
SELECT unnest(list_distinct(failed)) AS check_name, table_name, fields[1] AS row_key,
       array_to_string([coalesce(field, 'NULL') FOR field IN fields], '|') AS row_text
FROM judged
