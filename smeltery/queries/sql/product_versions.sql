-- Cleaned versions as of the first load ('first') and after all deliveries ('merged').
WITH everything AS (SELECT * FROM crm_prd_info UNION ALL BY NAME SELECT * FROM crm_prd_delta),
loads AS (
    SELECT 'first' AS stage, * FROM everything WHERE delivered_at IS NULL
    UNION ALL
    SELECT 'merged', * FROM everything
    QUALIFY prd_id IS NULL
         OR delivered_at IS NOT DISTINCT FROM max(delivered_at) OVER (PARTITION BY prd_id)
)
SELECT r.stage, r.prd_id,
       translate(left(r.prd_key, 5), '-', '_') AS cat_id,
       substr(r.prd_key, 7) AS prd_key,
       r.prd_nm,
       coalesce(r.prd_cost, 0) AS prd_cost,
       coalesce(MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}
                    [upper(trim(r.prd_line, ' '))], 'n/a') AS prd_line,
       r.prd_start_dt::DATE AS prd_start_dt,
       lead(r.prd_start_dt::DATE) OVER (
           PARTITION BY r.stage, upper(rtrim(r.prd_key, ' '))
           ORDER BY r.prd_start_dt NULLS FIRST, r.prd_id NULLS FIRST, r.prd_key NULLS FIRST,
                    r.prd_nm NULLS FIRST, r.prd_cost NULLS FIRST, r.prd_line NULLS FIRST,
                    r.delivered_at NULLS FIRST) - 1 AS prd_end_dt,
       r.delivered_at
FROM loads AS r
