SELECT *, violations = 0 AS passed
FROM (
    SELECT 'check_primary_keys' AS check_name, count(*) AS violations FROM check_primary_keys
    UNION ALL SELECT 'check_whitespace', count(*) FROM check_whitespace
    UNION ALL SELECT 'check_product_cost', count(*) FROM check_product_cost
    UNION ALL SELECT 'check_product_date_order', count(*) FROM check_product_date_order
    UNION ALL SELECT 'check_integer_dates', count(*) FROM check_integer_dates
    UNION ALL SELECT 'check_sales_date_order', count(*) FROM check_sales_date_order
    UNION ALL SELECT 'check_sales_measures', count(*) FROM check_sales_measures
    WHERE layer = 'bronze'
    UNION ALL SELECT 'check_birthdate_range', count(*) FROM check_birthdate_range
    UNION ALL SELECT 'check_sales_references', count(*) FROM check_sales_references
    UNION ALL SELECT 'check_key_alignment', count(*) FROM check_key_alignment
)
