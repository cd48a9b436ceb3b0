SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_sales, sls_quantity,
       prd_id, cat_id, prd_cost, prd_start_dt
FROM (SELECT *, row_number() OVER () AS line_id FROM silver_sales)
LEFT JOIN silver_products
       ON upper(rtrim(prd_key, ' ')) = upper(rtrim(sls_prd_key, ' '))
      AND sls_order_dt >= prd_start_dt AND sls_order_dt <= coalesce(prd_end_dt, DATE 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY line_id
    ORDER BY prd_start_dt DESC, prd_id DESC NULLS LAST, prd_cost DESC, cat_id DESC NULLS LAST) = 1
