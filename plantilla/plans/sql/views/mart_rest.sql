-- What the mart adds to an employee, for the emails that have a valid first assignment and a review.
-- uses: first_assignments, first_reviews
SELECT email, proyecto, horas_trabajadas, rol, rendimiento, feedback_ultimo_mes, fecha_ultima_evaluacion,
       rendimiento AS nivel_rendimiento
FROM first_assignments JOIN first_reviews USING (email)
WHERE horas_trabajadas BETWEEN 0 AND 250
