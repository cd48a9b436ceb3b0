SELECT source_table, file_name, count(line_no) AS data_lines, count(reason) AS rejected_lines,
       if(rejected_lines > 10, 'failed', 'loaded') AS status,
       if(rejected_lines > 10, 0, data_lines - rejected_lines) AS rows_loaded
FROM (SELECT DISTINCT source_table, file_name FROM extract_lines)
JOIN source_table_names ON source_table = table_name
LEFT JOIN judged_lines USING (source_table, file_name)
GROUP BY source_table, file_name
