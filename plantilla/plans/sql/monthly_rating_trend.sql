-- uses: staff, rating_history
WITH months AS (
    SELECT departamento, date_trunc('month', review_date)::DATE AS month_start, count(*) AS n,
           count(*) FILTER (rendimiento IN ('Alto', 'Muy Alto')) AS n_high
    FROM rating_history JOIN staff USING (email) GROUP BY ALL
)
SELECT m.departamento, m.month_start, m.n AS n_reviews, m.n_high / m.n AS share_high,
       sum(q.n_high) / sum(q.n) AS share_high_3m
FROM months m JOIN months q
  ON m.departamento IS NOT DISTINCT FROM q.departamento
 AND date_diff('month', q.month_start, m.month_start) BETWEEN 0 AND 2
GROUP BY m.departamento, m.month_start, m.n, m.n_high
