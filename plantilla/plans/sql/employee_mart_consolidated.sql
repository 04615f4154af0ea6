-- uses: typed_employees, bookings
WITH people AS (
    SELECT *, trim(ASCII_LOWER(email), ' ') AS address FROM typed_employees
    WHERE FILLED(email) AND sueldo BETWEEN 15000 AND 120000 AND antiguedad BETWEEN 0 AND 30
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY seq DESC) = 1
), hours AS (
    SELECT trim(ASCII_LOWER(email), ' ') AS address, sum(horas_trabajadas)::BIGINT AS total_horas,
           count(DISTINCT proyecto) AS n_proyectos
    FROM bookings GROUP BY address
), latest AS (
    SELECT *, trim(ASCII_LOWER(email), ' ') AS address, AS_DAY(fecha_ultima_evaluacion) AS review_date FROM evaluaciones
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY review_date DESC NULLS LAST, seq DESC) = 1
)
SELECT nombre, address AS email, departamento, puesto, sueldo, antiguedad, total_horas, n_proyectos,
       rendimiento, fecha_ultima_evaluacion, SALARY_BAND(sueldo) AS categoria_sueldo
FROM people JOIN hours USING (address) JOIN latest USING (address)
