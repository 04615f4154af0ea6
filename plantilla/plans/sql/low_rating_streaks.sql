-- uses: rating_history
SELECT email, min(review_date) AS first_date, max(review_date) AS last_date, count(*) AS n_reviews,
       max(review_date) = max(latest) AS is_ongoing
FROM (
    SELECT *, max(review_date) OVER (PARTITION BY email) AS latest,
           row_number() OVER (PARTITION BY email ORDER BY review_date)
           - row_number() OVER (PARTITION BY email, rendimiento ORDER BY review_date) AS run
    FROM rating_history
) WHERE rendimiento = 'Bajo' GROUP BY email, run HAVING count(*) >= 2
