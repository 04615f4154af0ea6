-- uses: first_employees, last_changes
SELECT nombre, email, departamento, puesto, sueldo, antiguedad, NULL::BIGINT AS cambio_id
FROM first_employees ANTI JOIN last_changes USING (email)
UNION ALL
SELECT nombre, email, departamento, puesto, sueldo, antiguedad, cambio_id FROM last_changes WHERE operacion <> 'baja'
