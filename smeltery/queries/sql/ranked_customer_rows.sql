-- Every identified customer row, first load and deliveries alike, cleaned; place 1 is the best.
SELECT r.cst_id, r.cst_key,
       trim(r.cst_firstname, ' ') AS cst_firstname,
       trim(r.cst_lastname, ' ') AS cst_lastname,
       coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(r.cst_marital_status, ' '))], 'n/a')
           AS cst_marital_status,
       coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(r.cst_gndr, ' '))], 'n/a') AS cst_gndr,
       r.cst_create_date::DATE AS cst_create_date,
       r.delivered_at,
       row_number() OVER (
           PARTITION BY r.cst_id
           ORDER BY r.cst_create_date DESC NULLS LAST, r.delivered_at DESC NULLS LAST,
                    r.cst_key NULLS FIRST, r.cst_firstname NULLS FIRST, r.cst_lastname NULLS FIRST,
                    r.cst_marital_status NULLS FIRST, r.cst_gndr NULLS FIRST) AS place
FROM (SELECT * FROM crm_cust_info UNION ALL BY NAME SELECT * FROM crm_cust_delta) AS r
WHERE r.cst_id IS NOT NULL
