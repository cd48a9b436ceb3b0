WITH sides AS (
    SELECT upper(rtrim(product_number, ' ')) AS number,
           arg_max(d, product_key) FILTER (stage = 'first') AS o,
           arg_max(d, product_key) FILTER (stage = 'merged') AS n
    FROM product_dimensions AS d
    WHERE product_number IS NOT NULL
    GROUP BY 1
),
compared AS (
    SELECT *, concat_ws(',',
        if(o.product_id IS DISTINCT FROM n.product_id, 'product_id', NULL),
        if(o.product_name IS DISTINCT FROM n.product_name, 'product_name', NULL),
        if(o.category_id IS DISTINCT FROM n.category_id, 'category_id', NULL),
        if(o.category IS DISTINCT FROM n.category, 'category', NULL),
        if(o.subcategory IS DISTINCT FROM n.subcategory, 'subcategory', NULL),
        if(o.maintenance IS DISTINCT FROM n.maintenance, 'maintenance', NULL),
        if(o.cost IS DISTINCT FROM n.cost, 'cost', NULL),
        if(o.product_line IS DISTINCT FROM n.product_line, 'product_line', NULL),
        if(o.start_date IS DISTINCT FROM n.start_date, 'start_date', NULL)) AS differing
    FROM sides
)
SELECT number AS product_number,
       CASE WHEN o.product_key IS NULL THEN 'added' WHEN n.product_key IS NULL THEN 'removed'
            WHEN differing <> '' THEN 'changed'
            WHEN o.product_key <> n.product_key THEN 'renumbered' END AS change_type,
       if(change_type = 'changed', differing, NULL) AS changed_columns,
       o.product_key AS old_product_key, n.product_key AS new_product_key
FROM compared
WHERE change_type IS NOT NULL
