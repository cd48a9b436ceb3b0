SELECT 'product' AS missing, *
FROM crm_sales_details
ANTI JOIN silver_products ON upper(rtrim(prd_key, ' ')) = upper(rtrim(sls_prd_key, ' '))
WHERE sls_prd_key IS NOT NULL
UNION ALL
SELECT 'customer', *
FROM crm_sales_details
ANTI JOIN silver_customers ON cst_id = sls_cust_id
WHERE sls_cust_id IS NOT NULL
