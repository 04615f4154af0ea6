-- uses: dated_reviews, first_employees, usable_changes
WITH records AS (
    SELECT email, operacion, vigente_desde, cambio_id, departamento, puesto, sueldo AS pay FROM usable_changes
    UNION ALL BY NAME
    SELECT email, 'export' AS operacion, departamento, puesto, sueldo AS pay FROM first_employees
)
SELECT seq, r.email, review_date, rendimiento,
       CASE WHEN operacion IS NULL THEN 'unknown' WHEN operacion = 'baja' THEN 'left' ELSE 'active' END AS status,
       CASE WHEN status = 'active' THEN departamento END AS departamento,
       CASE WHEN status = 'active' THEN puesto END AS puesto,
       CASE WHEN status = 'active' THEN AS_INTEGER(pay) END AS sueldo
FROM dated_reviews r LEFT JOIN records c ON c.email = r.email AND coalesce(vigente_desde::DATE <= review_date, true)
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY vigente_desde DESC NULLS LAST, cambio_id DESC) = 1
