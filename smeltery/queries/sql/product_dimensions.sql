-- The product dimension of each stage of the product versions.
SELECT row_number() OVER (
           PARTITION BY stage
           ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, product_id NULLS FIRST,
                    product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
                    subcategory NULLS FIRST, maintenance NULLS FIRST, cost, product_line)
           AS product_key, *
FROM (
    SELECT stage, prd_id, prd_key, prd_nm, cat_id, cat, subcat, maintenance, prd_cost, prd_line,
           prd_start_dt
    FROM product_versions
    LEFT JOIN erp_px_cat_g1v2 ON upper(rtrim(id, ' ')) = upper(rtrim(cat_id, ' '))
    WHERE prd_end_dt IS NULL
) AS members (stage, product_id, product_number, product_name, category_id, category, subcategory,
              maintenance, cost, product_line, start_date)
