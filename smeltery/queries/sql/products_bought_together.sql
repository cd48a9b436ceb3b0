WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS product_orders
    FROM (SELECT DISTINCT sls_ord_num, upper(rtrim(sls_prd_key, ' ')) AS product
          FROM crm_sales_details
          WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL)
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS shared_orders,
       a.product_orders AS orders_a, b.product_orders AS orders_b,
       count(*) * (SELECT count(DISTINCT sls_ord_num) FROM items)
           / (a.product_orders * b.product_orders) AS lift
FROM items AS a
JOIN items AS b ON a.sls_ord_num = b.sls_ord_num AND a.product < b.product
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 3
