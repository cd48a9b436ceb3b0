-- Every archived data line with its fields, and the reason to reject it if there is one.
-- A layout has a letter per column: s text, i 32-bit and l 64-bit integer, d date, t timestamp.
WITH layouts (source_table, layout) AS (
    VALUES ('crm_cust_info', 'lssssst'), ('crm_prd_info', 'lssistt'),
           ('crm_sales_details', 'ssliiiiii'), ('erp_cust_az12', 'sds'),
           ('erp_loc_a101', 'ss'), ('erp_px_cat_g1v2', 'ssss')
),
bare AS (
    SELECT * REPLACE (regexp_replace(line_text, '\r$', '') AS line_text)
    FROM extract_lines JOIN layouts USING (source_table)
    WHERE line_no <> 1
),
cells AS (
    SELECT *, unnest(fields) AS cell, layout[generate_subscripts(fields, 1)] AS kind
    FROM (SELECT *, string_split(line_text, ',') AS fields FROM bare WHERE line_text <> '')
)
SELECT source_table, file_name, line_no, line_text,
       [nullif(field, '') FOR field IN any_value(fields)] AS fields,
       CASE WHEN count(*) <> length(any_value(layout)) THEN 'field_count'
            WHEN NOT bool_and(cell = '' OR CASE kind
                WHEN 'i' THEN regexp_full_match(cell, '-?[0-9]+')
                          AND try_cast(cell AS INTEGER) IS NOT NULL
                WHEN 'l' THEN regexp_full_match(cell, '-?[0-9]+')
                          AND try_cast(cell AS BIGINT) IS NOT NULL
                WHEN 'd' THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d')
                          AND coalesce(year(try_cast(cell AS DATE)) > 0, false)
                WHEN 't' THEN regexp_full_match(
                                  cell, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                          AND coalesce(year(try_cast(cell AS TIMESTAMP)) > 0, false)
                ELSE true END) THEN 'bad_value'
            WHEN bool_or(kind = 's' AND length(cell) > 50) THEN 'too_long'
       END AS reason
FROM cells
GROUP BY source_table, file_name, line_no, line_text
