-- The report of a bronze load, but for its timings.
SELECT table_name,
       (SELECT count(DISTINCT file_name) FROM extract_lines WHERE source_table = table_name)
           AS file_count,
       count(line_no) - count(reason) AS rows_loaded,
       coalesce(sum(len(fields) - list_count(fields)) FILTER (reason IS NULL), 0)::BIGINT
           AS null_values,
       count(reason) AS rows_rejected,
       'ok' AS status
FROM source_table_names
LEFT JOIN judged_lines ON source_table = table_name
GROUP BY table_name
