-- uses: first_employees, usable_changes
WITH events AS (
    SELECT email, NULL::TIMESTAMP AS moment, [departamento, puesto, sueldo] AS state FROM first_employees
    UNION ALL
    SELECT email, vigente_desde, CASE WHEN operacion <> 'baja' THEN [departamento, puesto, sueldo] END
    FROM usable_changes
    QUALIFY row_number() OVER (PARTITION BY email, vigente_desde ORDER BY cambio_id DESC) = 1
), turns AS (
    SELECT * FROM events QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY email ORDER BY moment NULLS FIRST)
)
SELECT email, (count(state) OVER person)::INTEGER AS version_no, state[1] AS departamento, state[2] AS puesto,
       state[3] AS sueldo, moment AS valid_from, lead(moment) OVER person AS valid_to
FROM turns WINDOW person AS (PARTITION BY email ORDER BY moment NULLS FIRST) QUALIFY state IS NOT NULL
