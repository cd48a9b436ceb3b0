SELECT table_name, column_name,
       raw_key.regexp_replace('[0-9]', '9', 'g').regexp_replace('[A-Z]', 'A', 'g')
              .regexp_replace('[a-z]', 'a', 'g') AS key_format,
       count(*) AS row_count
FROM (
    SELECT 'crm_cust_info', 'cst_key', cst_key FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', 'prd_key', prd_key FROM crm_prd_info
    UNION ALL SELECT 'crm_sales_details', 'sls_ord_num', sls_ord_num FROM crm_sales_details
    UNION ALL SELECT 'crm_sales_details', 'sls_prd_key', sls_prd_key FROM crm_sales_details
    UNION ALL SELECT 'erp_cust_az12', 'cid', cid FROM erp_cust_az12
    UNION ALL SELECT 'erp_loc_a101', 'cid', cid FROM erp_loc_a101
    UNION ALL SELECT 'erp_px_cat_g1v2', 'id', id FROM erp_px_cat_g1v2
) AS raw_keys (table_name, column_name, raw_key)
GROUP BY ALL
