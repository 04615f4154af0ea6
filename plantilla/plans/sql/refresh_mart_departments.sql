-- A full rebuild with all changes.
-- uses: current_staff, mart_rest
SELECT nombre, email, nullif(departamento, '') AS departamento, puesto, sueldo, antiguedad, mart_rest.* EXCLUDE (email),
       SALARY_BAND(sueldo) AS categoria_sueldo
FROM current_staff JOIN mart_rest USING (email)
