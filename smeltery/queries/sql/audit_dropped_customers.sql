SELECT * EXCLUDE (place, own, kept),
       CASE WHEN cst_id IS NULL THEN 'null_id'
            WHEN own IS NOT DISTINCT FROM kept THEN 'repeat'
            WHEN cst_create_date IS NOT DISTINCT FROM kept.cst_create_date THEN 'tie'
            ELSE 'older' END AS reason,
       if(cst_id IS NULL, NULL, kept.cst_create_date) AS kept_create_date
FROM (
    SELECT *, r AS own, row_number() OVER newest AS place, first_value(r) OVER newest AS kept
    FROM crm_cust_info AS r
    WINDOW newest AS (
        PARTITION BY cst_id
        ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
                 cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST)
)
WHERE cst_id IS NULL OR place > 1
