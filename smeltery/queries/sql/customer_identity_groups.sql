WITH RECURSIVE edges AS MATERIALIZED (
    SELECT unnest([cst_id_a, cst_id_b]) AS here, unnest([cst_id_b, cst_id_a]) AS there
    FROM duplicate_customer_pairs
),
reached (cst_id, origin) AS (
    SELECT cst_id, cst_id FROM silver_customers
    UNION
    SELECT there, origin FROM reached JOIN edges ON here = cst_id WHERE origin < there
)
SELECT cst_id, min(origin) AS master_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY cst_id
