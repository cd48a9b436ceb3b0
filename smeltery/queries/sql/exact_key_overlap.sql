-- The true counts that the key overlap estimates.
SELECT link, count(*) FILTER (in_child) AS child_keys, count(*) FILTER (in_parent) AS parent_keys,
       count(*) FILTER (in_child AND in_parent) AS shared_keys
FROM (
    SELECT link, bool_or(is_child) AS in_child, bool_or(NOT is_child) AS in_parent
    FROM link_keys
    WHERE link_key IS NOT NULL
    GROUP BY link, link_key
)
GROUP BY link
