WITH levels(verdict, rating, level) AS (
    VALUES ('Necesita mejorar', 'Bajo', 1), ('Cumple expectativas', 'Medio', 2),
           ('Supera expectativas', 'Alto', 3), ('Excelente', 'Muy Alto', 4)
)
SELECT v.verdict, r.rating, count(*) AS n_reviews, v.level = r.level AS agrees
FROM evaluaciones
LEFT JOIN levels v ON v.verdict = split_part(feedback_ultimo_mes, '.', 1)
LEFT JOIN levels r ON r.rating = rendimiento
GROUP BY ALL
