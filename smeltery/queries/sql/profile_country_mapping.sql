SELECT DISTINCT r.cntry AS old_cntry,
       coalesce(MAP {'DE': 'Germany', 'US': 'United States', 'USA': 'United States'}
                    [upper(trim(r.cntry, ' '))], nullif(trim(r.cntry, ' '), ''), 'n/a') AS cntry
FROM erp_loc_a101 AS r
