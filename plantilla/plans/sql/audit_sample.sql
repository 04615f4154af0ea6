-- uses: employee_mart
SELECT email, departamento, sueldo, rendimiento, count(*) OVER (PARTITION BY departamento) AS department_size
FROM employee_mart
QUALIFY row_number() OVER (PARTITION BY departamento ORDER BY sha256('audit:' || email)) <= ceil(department_size / 20)
