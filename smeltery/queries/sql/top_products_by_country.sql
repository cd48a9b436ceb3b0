SELECT country, category,
       (row_number() OVER (PARTITION BY country, category ORDER BY amount DESC, product_key))::INT
           AS sales_rank,
       product_key, product_number, amount AS sales_amount
FROM (
    SELECT country, category, product_key, product_number,
           coalesce(sum(sales_amount), 0)::BIGINT AS amount
    FROM star_lines
    WHERE customer_key IS NOT NULL AND product_key IS NOT NULL
    GROUP BY ALL
)
QUALIFY sales_rank <= 10
