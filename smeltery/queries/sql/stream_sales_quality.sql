SELECT time_bucket(INTERVAL 6 HOUR, delivered_at) - to_hours(hours_back) AS period_start,
       count(*) AS line_count, count(*) FILTER (bad_date) AS bad_date_lines,
       count(*) FILTER (bad_order) AS date_order_lines,
       count(*) FILTER (bad_measure) AS bad_measure_lines,
       count(*) FILTER (bad_date OR bad_order OR bad_measure) / count(*) AS defect_rate
FROM (
    SELECT delivered_at, unnest([0, 6, 12, 18]) AS hours_back,
           least(sls_order_dt, sls_ship_dt, sls_due_dt) < 19000101
               OR greatest(sls_order_dt, sls_ship_dt, sls_due_dt) > 20500101 AS bad_date,
           sls_order_dt > least(sls_ship_dt, sls_due_dt) OR sls_ship_dt > sls_due_dt AS bad_order,
           (least(sls_sales, sls_quantity, sls_price) > 0
            AND sls_quantity::BIGINT * sls_price = sls_sales) IS NOT TRUE AS bad_measure
    FROM crm_sales_delta
)
GROUP BY 1
