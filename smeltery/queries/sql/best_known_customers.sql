SELECT cst_id,
       arg_min(cst_key, place) FILTER (knows[1]) AS cst_key,
       arg_min(cst_firstname, place) FILTER (knows[2]) AS cst_firstname,
       arg_min(cst_lastname, place) FILTER (knows[3]) AS cst_lastname,
       coalesce(arg_min(cst_marital_status, place) FILTER (knows[4]), 'n/a') AS cst_marital_status,
       coalesce(arg_min(cst_gndr, place) FILTER (knows[5]), 'n/a') AS cst_gndr,
       first(cst_create_date ORDER BY place) AS cst_create_date,
       count(*) AS source_rows,
       (list_sum([bool_or(knows[1]), bool_or(knows[2]), bool_or(knows[3]), bool_or(knows[4]),
                  bool_or(knows[5])]::INTEGER[])
        - list_sum(arg_min(knows, place)::INTEGER[]))::INTEGER AS filled_fields
FROM (
    SELECT *, [trim(cst_key, ' ') <> '', cst_firstname <> '', cst_lastname <> '',
               cst_marital_status <> 'n/a', cst_gndr <> 'n/a'] AS knows
    FROM ranked_customer_rows
    WHERE delivered_at IS NULL
)
GROUP BY cst_id
