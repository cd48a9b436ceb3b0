SELECT 'bronze' AS layer, unnest(['cst_gndr', 'cst_marital_status']) AS column_name,
       unnest([cst_gndr, cst_marital_status]) AS found_value
FROM crm_cust_info
UNION SELECT 'bronze', 'prd_line', prd_line FROM crm_prd_info
UNION SELECT 'bronze', 'gen', gen FROM erp_cust_az12
UNION SELECT 'bronze', unnest(['cat', 'subcat', 'maintenance']), unnest([cat, subcat, maintenance])
FROM erp_px_cat_g1v2
UNION SELECT 'silver', unnest(['cid', 'cntry']), unnest([cid, cntry]) FROM silver_locations
UNION SELECT 'gold', 'gender', gender FROM dim_customers
