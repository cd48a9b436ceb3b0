SELECT *, violations = 0 AS passed
FROM (
    SELECT 'customer_id', count(*), count(*) FILTER (cst_id IS NULL OR uses > 1)
    FROM (SELECT cst_id, count(*) OVER (PARTITION BY cst_id) AS uses FROM silver_customers)
    UNION ALL SELECT 'product_id', count(*), count(*) FILTER (prd_id IS NULL OR uses > 1)
    FROM (SELECT prd_id, count(*) OVER (PARTITION BY prd_id) AS uses FROM silver_products)
    UNION ALL SELECT 'first_name_spaces', count(*),
                     count(*) FILTER (regexp_matches(cst_firstname, '^ | $'))
    FROM silver_customers
    UNION ALL SELECT 'product_name_spaces', count(*),
                     count(*) FILTER (regexp_matches(prd_nm, '^ | $'))
    FROM silver_products
    UNION ALL SELECT 'order_number_spaces', count(*),
                     count(*) FILTER (regexp_matches(sls_ord_num, '^ | $'))
    FROM silver_sales
    UNION ALL SELECT 'category_spaces', count(*),
                     count(*) FILTER (regexp_matches(cat, '^ | $')
                                      OR regexp_matches(subcat, '^ | $')
                                      OR regexp_matches(maintenance, '^ | $'))
    FROM silver_categories
    UNION ALL SELECT 'product_cost', count(*), count(*) FILTER ((prd_cost >= 0) IS NOT TRUE)
    FROM silver_products
    UNION ALL SELECT 'product_date_order', count(*), count(*) FILTER (prd_start_dt > prd_end_dt)
    FROM silver_products
    UNION ALL SELECT 'sales_date_order', count(*),
                     count(*) FILTER (sls_order_dt > least(sls_ship_dt, sls_due_dt)
                                      OR sls_ship_dt > sls_due_dt)
    FROM silver_sales
    UNION ALL SELECT 'sales_measures', count(*),
                     count(*) - count(*) FILTER (least(sls_sales, sls_quantity, sls_price) > 0
                                                 AND sls_quantity * sls_price = sls_sales)
    FROM silver_sales
    UNION ALL SELECT 'birthdate_range', count(*),
                     count(*) FILTER (bdate NOT BETWEEN DATE '1926-01-01' AND DATE '2025-01-01')
    FROM silver_demographics
) AS counts (check_name, rows_checked, violations)
