SELECT translate(r.cid, '-', '') AS cid, m.cntry, TIMESTAMP '2025-01-01' AS dwh_create_date
FROM erp_loc_a101 AS r
JOIN profile_country_mapping AS m ON r.cntry IS NOT DISTINCT FROM m.old_cntry
