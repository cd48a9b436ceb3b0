-- The report of a silver load, but for its timings.
WITH stored AS (
    SELECT 'crm_cust_info' AS table_name, [unpack(COLUMNS(*)::VARCHAR)] AS cells
    FROM silver_customers
    UNION ALL SELECT 'crm_prd_info', [unpack(COLUMNS(*)::VARCHAR)] FROM silver_products
    UNION ALL SELECT 'crm_sales_details', [unpack(COLUMNS(*)::VARCHAR)] FROM silver_sales
    UNION ALL SELECT 'erp_cust_az12', [unpack(COLUMNS(*)::VARCHAR)] FROM silver_demographics
    UNION ALL SELECT 'erp_loc_a101', [unpack(COLUMNS(*)::VARCHAR)] FROM silver_locations
    UNION ALL SELECT 'erp_px_cat_g1v2', [unpack(COLUMNS(*)::VARCHAR)] FROM silver_categories
)
SELECT table_name,
       if(table_name = 'crm_cust_info', (SELECT count(*) FROM crm_cust_info), count(cells))
           AS rows_read,
       count(cells) AS rows_written,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_values,
       coalesce(sum(len([cell FOR cell IN cells IF cell = 'n/a'])), 0)::BIGINT AS na_values,
       TIMESTAMP '2025-01-01' AS load_time,
       'ok' AS status
FROM source_table_names
LEFT JOIN stored USING (table_name)
GROUP BY table_name
