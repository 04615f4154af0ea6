-- uses: employee_mart
SELECT * FROM employee_mart WHERE nivel_rendimiento = 'Bajo' ORDER BY email LIMIT 10
