SELECT * REPLACE (cst_create_date::DATE AS cst_create_date),
       TIMESTAMP '2025-01-01' AS dwh_create_date,
       nullif(concat_ws(',', if(length(cst_key) > 50, 'cst_key', NULL),
                        if(length(cst_firstname) > 50, 'cst_firstname', NULL),
                        if(length(cst_lastname) > 50, 'cst_lastname', NULL),
                        if(length(cst_marital_status) > 50, 'cst_marital_status', NULL),
                        if(length(cst_gndr) > 50, 'cst_gndr', NULL)), '') AS too_long_columns
FROM crm_cust_info
