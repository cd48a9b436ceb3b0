-- Each cell is written as text, and a number also keeps its value to sort by.
WITH cells AS (
    SELECT 'crm_cust_info' AS table_name, unnest([unpack(alias(COLUMNS(*)))]) AS column_name,
           unnest([unpack(typeof(COLUMNS(*)))]) AS kind,
           unnest([unpack(COLUMNS(*)::VARCHAR)]) AS cell
    FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', unnest([unpack(alias(COLUMNS(*)))]),
           unnest([unpack(typeof(COLUMNS(*)))]), unnest([unpack(COLUMNS(*)::VARCHAR)])
    FROM crm_prd_info
    UNION ALL SELECT 'crm_sales_details', unnest([unpack(alias(COLUMNS(*)))]),
           unnest([unpack(typeof(COLUMNS(*)))]), unnest([unpack(COLUMNS(*)::VARCHAR)])
    FROM crm_sales_details
    UNION ALL SELECT 'erp_cust_az12', unnest([unpack(alias(COLUMNS(*)))]),
           unnest([unpack(typeof(COLUMNS(*)))]), unnest([unpack(COLUMNS(*)::VARCHAR)])
    FROM erp_cust_az12
    UNION ALL SELECT 'erp_loc_a101', unnest([unpack(alias(COLUMNS(*)))]),
           unnest([unpack(typeof(COLUMNS(*)))]), unnest([unpack(COLUMNS(*)::VARCHAR)])
    FROM erp_loc_a101
    UNION ALL SELECT 'erp_px_cat_g1v2', unnest([unpack(alias(COLUMNS(*)))]),
           unnest([unpack(typeof(COLUMNS(*)))]), unnest([unpack(COLUMNS(*)::VARCHAR)])
    FROM erp_px_cat_g1v2
),
shown AS (
    SELECT *, if(kind = 'TIMESTAMP', left(cell, 19), cell) AS label,
           (if(kind IN ('INTEGER', 'BIGINT'), try_cast(cell AS BIGINT), 0), cell) AS place
    FROM cells
)
SELECT table_name, column_name, count(kind) AS row_count, count(kind) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_count,
       (max(length(cell)) FILTER (kind = 'VARCHAR'))::INTEGER AS max_length,
       arg_min(label, place) AS min_value, arg_max(label, place) AS max_value
FROM source_table_names
JOIN information_schema.columns USING (table_name)
LEFT JOIN shown USING (table_name, column_name)
GROUP BY table_name, column_name
