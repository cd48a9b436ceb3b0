SELECT 'erp_cust_az12' AS table_name, cst_id, cst_key
FROM silver_customers
ANTI JOIN silver_demographics ON upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))
UNION ALL
SELECT 'erp_loc_a101', cst_id, cst_key
FROM silver_customers
ANTI JOIN silver_locations ON upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))
