-- uses: dated_reviews, staff
SELECT departamento, date_trunc('week', review_date)::DATE AS week_start, count(*) AS n_reviews,
       count(*) FILTER (rendimiento = 'Muy Alto') AS n_muy_alto
FROM (SELECT DISTINCT * EXCLUDE (seq) FROM dated_reviews) JOIN staff USING (email) GROUP BY ALL
