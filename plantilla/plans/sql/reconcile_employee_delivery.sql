-- uses: landed_employees, first_employees, usable_changes
WITH delivered AS (
    SELECT r.*, f.recibido FROM landed_employees r JOIN empleados_csv f USING (archivo_id) WHERE FILLED(r.email)
    QUALIFY row_number() OVER (PARTITION BY r.email ORDER BY archivo_id DESC, position DESC) = 1
), records AS (
    SELECT email, NULL::TIMESTAMP AS moment, 0 AS cambio_id, 'alta' AS operacion, departamento, puesto, sueldo
    FROM first_employees
    UNION ALL SELECT email, vigente_desde, cambio_id, operacion, departamento, puesto, sueldo FROM usable_changes
), compared AS (
    SELECT d.email, d.archivo_id, k.operacion,
           d.departamento AS file_departamento,
           CASE WHEN k.operacion <> 'baja' THEN nullif(k.departamento, '') END AS known_departamento,
           d.puesto AS file_puesto,
           CASE WHEN k.operacion <> 'baja' THEN nullif(k.puesto, '') END AS known_puesto,
           AS_INTEGER(d.sueldo) AS file_sueldo,
           CASE WHEN k.operacion <> 'baja' THEN AS_INTEGER(k.sueldo) END AS known_sueldo
    FROM delivered d LEFT JOIN records k ON k.email = d.email AND coalesce(k.moment <= d.recibido, true)
    QUALIFY row_number() OVER (PARTITION BY d.email ORDER BY k.moment DESC NULLS LAST, k.cambio_id DESC) = 1
)
SELECT email, archivo_id,
       CASE WHEN operacion IS NULL THEN 'unknown'
            WHEN operacion = 'baja' THEN 'left'
            WHEN file_departamento IS NOT DISTINCT FROM known_departamento
             AND file_puesto IS NOT DISTINCT FROM known_puesto
             AND file_sueldo IS NOT DISTINCT FROM known_sueldo THEN 'same'
            ELSE 'differs' END AS status,
       * EXCLUDE (email, archivo_id, operacion)
FROM compared
