-- uses: staff, first_assignments, first_reviews
SELECT nombre, s.email, departamento, puesto, sueldo, antiguedad, proyecto, horas_trabajadas, rol,
       rendimiento, feedback_ultimo_mes, fecha_ultima_evaluacion,
       rendimiento AS nivel_rendimiento, SALARY_BAND(sueldo) AS categoria_sueldo,
       a.seq IS NOT NULL AS has_assignment, r.seq IS NOT NULL AS has_review
FROM staff s
LEFT JOIN first_assignments a ON a.email = s.email AND a.horas_trabajadas BETWEEN 0 AND 250
LEFT JOIN first_reviews r ON r.email = s.email
