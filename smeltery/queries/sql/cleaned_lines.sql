-- Every order line, first load and deliveries alike, cleaned and with its raw money beside it.
SELECT r.sls_ord_num, r.sls_prd_key, r.sls_cust_id,
       if(r.sls_order_dt BETWEEN 10000000 AND 99999999,
          try_strptime(r.sls_order_dt::VARCHAR, '%Y%m%d')::DATE, NULL) AS sls_order_dt,
       if(r.sls_ship_dt BETWEEN 10000000 AND 99999999,
          try_strptime(r.sls_ship_dt::VARCHAR, '%Y%m%d')::DATE, NULL) AS sls_ship_dt,
       if(r.sls_due_dt BETWEEN 10000000 AND 99999999,
          try_strptime(r.sls_due_dt::VARCHAR, '%Y%m%d')::DATE, NULL) AS sls_due_dt,
       if(r.sls_sales > 0 AND coalesce(r.sls_sales = r.expected, true), r.sls_sales, r.expected)
           AS sls_sales,
       r.sls_quantity,
       if(r.sls_price > 0, r.sls_price, r.sls_sales::BIGINT // nullif(r.sls_quantity, 0))
           AS sls_price,
       r.delivered_at, r.sls_sales AS raw_sales, r.sls_price AS raw_price
FROM (
    SELECT *, sls_quantity * abs(sls_price::BIGINT) AS expected
    FROM (SELECT * FROM crm_sales_details UNION ALL BY NAME SELECT * FROM crm_sales_delta)
) AS r
