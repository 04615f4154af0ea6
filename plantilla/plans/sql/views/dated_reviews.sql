-- Reviews with an email and a real date.
SELECT *, AS_DAY(fecha_ultima_evaluacion) AS review_date FROM evaluaciones
WHERE FILLED(email) AND review_date IS NOT NULL
