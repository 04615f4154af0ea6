-- uses: landed_employees, landed_assignments, landed_reviews
WITH e AS (
    SELECT * REPLACE (AS_INTEGER(sueldo) AS sueldo, AS_INTEGER(antiguedad) AS antiguedad) FROM landed_employees
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY archivo_id, position) = 1
), a AS (
    SELECT * FROM landed_assignments QUALIFY row_number() OVER (PARTITION BY email ORDER BY archivo_id, position) = 1
), r AS (
    SELECT * FROM landed_reviews QUALIFY row_number() OVER (PARTITION BY email ORDER BY archivo_id, position) = 1
)
SELECT nombre, email, departamento, puesto, sueldo, antiguedad, proyecto, horas_trabajadas, rol,
       rendimiento, feedback_ultimo_mes, fecha_ultima_evaluacion,
       rendimiento AS nivel_rendimiento, SALARY_BAND(sueldo) AS categoria_sueldo
FROM e JOIN a USING (email) JOIN r USING (email)
WHERE FILLED(email) AND sueldo BETWEEN 15000 AND 120000 AND antiguedad BETWEEN 0 AND 30
  AND horas_trabajadas BETWEEN 0 AND 250
