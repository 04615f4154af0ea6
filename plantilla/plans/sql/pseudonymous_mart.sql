-- uses: employee_mart
SELECT sha256('demo-secret:' || email) AS person_key, departamento, puesto, antiguedad, proyecto, horas_trabajadas, rol,
       nivel_rendimiento, categoria_sueldo
FROM employee_mart
