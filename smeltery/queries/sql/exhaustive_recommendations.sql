-- Every product that a customer lacks is scored, so this suits small tables only.
WITH lines AS (
    SELECT order_number, customer_id, upper(rtrim(product_number, ' ')) AS product
    FROM star_lines
    WHERE product_number IS NOT NULL
),
items AS (SELECT DISTINCT order_number, product FROM lines WHERE order_number IS NOT NULL),
sold AS (
    SELECT product, count(*) AS n, (SELECT count(DISTINCT order_number) FROM items) AS all_orders
    FROM items
    GROUP BY product
),
rules AS (
    SELECT a.product AS given, b.product, count(*) / (x.n + 10) AS score
    FROM items AS a
    JOIN items AS b ON a.order_number = b.order_number AND a.product <> b.product
    JOIN sold AS x ON x.product = a.product
    JOIN sold AS y ON y.product = b.product
    GROUP BY a.product, b.product, x.n, y.n, x.all_orders
    HAVING count(*) >= 3 AND count(*) * x.all_orders > x.n * y.n
),
offers AS (
    SELECT customer_id, rules.product, score, given
    FROM lines JOIN rules ON given = lines.product
    WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT cst_id, product, n / (all_orders + 10), NULL FROM silver_customers, sold
),
strongest AS (
    SELECT * FROM offers ANTI JOIN lines USING (customer_id, product)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, product ORDER BY score DESC, given NULLS FIRST) = 1
)
SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product))::INTEGER AS rank,
       product AS product_number, score, given AS because_of
FROM strongest
QUALIFY rank <= 5
