SELECT *, CASE WHEN raw_value NOT LIKE ' %' THEN 'trailing'
               WHEN raw_value NOT LIKE '% ' THEN 'leading' ELSE 'both' END AS side
FROM (
    SELECT 'crm_cust_info', 'cst_firstname', cst_firstname FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM crm_prd_info
    UNION ALL SELECT 'crm_sales_details', 'sls_ord_num', sls_ord_num FROM crm_sales_details
    UNION ALL SELECT 'erp_px_cat_g1v2', unnest(['cat', 'subcat', 'maintenance']),
                     unnest([cat, subcat, maintenance]) FROM erp_px_cat_g1v2
) AS texts (table_name, column_name, raw_value)
WHERE raw_value LIKE ' %' OR raw_value LIKE '% '
