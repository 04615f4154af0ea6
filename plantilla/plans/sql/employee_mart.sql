-- uses: staff, mart_rest
SELECT nombre, email, departamento, puesto, sueldo, antiguedad, mart_rest.* EXCLUDE (email),
       SALARY_BAND(sueldo) AS categoria_sueldo
FROM staff JOIN mart_rest USING (email)
