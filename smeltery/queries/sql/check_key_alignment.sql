WITH children (table_name, raw_key, cleaned_key, parent) AS (
    SELECT 'erp_cust_az12', cid, regexp_replace(cid, '^nas', '', 'i'), 'customer' FROM erp_cust_az12
    UNION ALL SELECT 'erp_loc_a101', cid, translate(cid, '-', ''), 'customer' FROM erp_loc_a101
    UNION ALL SELECT 'crm_prd_info', prd_key, translate(left(prd_key, 5), '-', '_'), 'category'
    FROM crm_prd_info
),
parents (parent, known_key) AS (
    SELECT 'customer', cst_key FROM silver_customers
    UNION ALL SELECT 'category', id FROM erp_px_cat_g1v2
)
SELECT table_name, raw_key, cleaned_key
FROM children
ANTI JOIN parents ON children.parent = parents.parent
                 AND upper(rtrim(cleaned_key, ' ')) = upper(rtrim(known_key, ' '))
WHERE raw_key IS NOT NULL
