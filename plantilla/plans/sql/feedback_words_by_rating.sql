WITH mentions AS (
    SELECT DISTINCT seq, rendimiento, unnest(regexp_extract_all(lower(feedback_ultimo_mes), '[\p{L}\p{M}]+')) AS word
    FROM evaluaciones WHERE RATED(rendimiento)
), counts AS (
    SELECT rendimiento, word, count(*) AS n_reviews, (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS n_all
    FROM mentions GROUP BY rendimiento, word
)
SELECT rendimiento, word,
       (row_number() OVER (PARTITION BY rendimiento
                           ORDER BY n_reviews / n_all DESC, n_reviews DESC, word))::INTEGER AS word_rank,
       n_reviews, n_all
FROM counts WHERE n_reviews >= 5 QUALIFY word_rank <= 20
