-- One rating per email and day.
SELECT email, AS_DAY(fecha_ultima_evaluacion) AS review_date, rendimiento FROM evaluaciones
WHERE FILLED(email) AND RATED(rendimiento) AND review_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY email, review_date ORDER BY seq DESC) = 1
