-- What the demand forecast tries to predict, beside the mean of the 13 weeks before it.
SELECT category, week_start,
       count(*) FILTER (order_date BETWEEN week_start AND week_start + 6) AS actual_lines,
       count(*) FILTER (order_date BETWEEN DATE '2024-07-01' AND DATE '2024-09-29') / 13
           AS recent_mean
FROM (SELECT *, DATE '2024-09-30' + 7 * unnest(range(13))::INTEGER AS week_start FROM star_lines)
WHERE category IS NOT NULL
GROUP BY category, week_start
HAVING bool_or(order_date BETWEEN DATE '2021-01-04' AND DATE '2024-09-29')
