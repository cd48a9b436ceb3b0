WITH people AS (
    SELECT DISTINCT cst_id, bdate, string_split(lower(cst_firstname || ' ' || cst_lastname), '')
               AS letters
    FROM silver_customers
    JOIN silver_demographics ON upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))
    WHERE cst_firstname <> '' AND cst_lastname <> ''
),
matches AS (
    SELECT a.cst_id AS x, b.cst_id AS y, true AS by_number
    FROM silver_customers AS a
    JOIN silver_customers AS b ON upper(rtrim(a.cst_key, ' ')) = upper(rtrim(b.cst_key, ' '))
    WHERE trim(a.cst_key, ' ') <> ''
    UNION ALL
    -- One edit apart: equal before some place, and equal again after it.
    SELECT a.cst_id, b.cst_id, false
    FROM people AS a
    JOIN people AS b ON a.bdate = b.bdate AND a.cst_id <> b.cst_id
    WHERE len(a.letters) - len(b.letters) IN (0, 1)
      AND list_bool_or([a.letters[:i - 1] = b.letters[:i - 1]
                        AND a.letters[i + 1:] = b.letters[i + 1 + len(b.letters) - len(a.letters):]
                        FOR i IN generate_series(1, len(a.letters))])
)
SELECT least(x, y) AS cst_id_a, greatest(x, y) AS cst_id_b,
       bool_or(by_number) AS same_number, bool_or(NOT by_number) AS similar_person
FROM matches
WHERE x <> y
GROUP BY 1, 2
