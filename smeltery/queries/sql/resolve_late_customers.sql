SELECT delivered_at, sls_ord_num, sls_prd_key, sls_cust_id,
       CASE WHEN cst_id IS NULL THEN 'waiting'
            WHEN first_delivered_at > delivered_at THEN 'released' ELSE 'on_time' END AS status,
       CASE status WHEN 'released' THEN first_delivered_at WHEN 'on_time' THEN delivered_at END
           AS released_at
FROM crm_sales_delta
LEFT JOIN customer_arrivals ON cst_id = sls_cust_id
