-- The key of every row on either side of each link between silver tables, as it is matched.
SELECT link, is_child, upper(rtrim(raw_key, ' ')) AS link_key
FROM (
    SELECT 'sales_product', true, sls_prd_key FROM silver_sales
    UNION ALL SELECT 'sales_product', false, prd_key FROM silver_products
    UNION ALL SELECT 'sales_customer', true, sls_cust_id::VARCHAR FROM silver_sales
    UNION ALL SELECT 'sales_customer', false, cst_id::VARCHAR FROM silver_customers
    UNION ALL SELECT 'demographics_customer', true, cid FROM silver_demographics
    UNION ALL SELECT 'demographics_customer', false, cst_key FROM silver_customers
    UNION ALL SELECT 'location_customer', true, cid FROM silver_locations
    UNION ALL SELECT 'location_customer', false, cst_key FROM silver_customers
    UNION ALL SELECT 'product_category', true, cat_id FROM silver_products
    UNION ALL SELECT 'product_category', false, id FROM silver_categories
) AS sides (link, is_child, raw_key)
