-- uses: employee_mart
SELECT puesto, count(*) AS n_employees FROM employee_mart GROUP BY puesto
