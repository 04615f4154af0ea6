-- uses: rating_history
SELECT from_rating, to_rating, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_rating) AS share
FROM (SELECT rendimiento AS from_rating, lead(rendimiento) OVER (PARTITION BY email ORDER BY review_date) AS to_rating
      FROM rating_history)
WHERE to_rating IS NOT NULL GROUP BY from_rating, to_rating
