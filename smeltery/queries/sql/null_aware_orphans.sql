WITH children AS (SELECT link, link_key FROM link_keys WHERE is_child),
parents AS (SELECT link, link_key FROM link_keys WHERE NOT is_child),
strays AS (SELECT * FROM children ANTI JOIN parents USING (link, link_key))
SELECT link,
       (SELECT count(*) FROM children WHERE link = l.link) AS child_rows,
       (SELECT count(*) - count(link_key) FROM children WHERE link = l.link) AS null_child_rows,
       (SELECT count(*) - count(link_key) FROM parents WHERE link = l.link) AS null_parent_rows,
       (SELECT count(link_key) FROM strays WHERE link = l.link) AS unmatched_rows,
       (SELECT count(*) FROM strays WHERE link = l.link AND (
            l.link NOT IN (SELECT link FROM parents)
            OR link_key IS NOT NULL
               AND l.link NOT IN (SELECT link FROM parents WHERE link_key IS NULL)))
           AS certain_orphans
FROM unnest(['sales_product', 'sales_customer', 'demographics_customer', 'location_customer',
             'product_category']) AS l (link)
