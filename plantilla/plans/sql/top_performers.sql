-- uses: employee_mart
SELECT * FROM employee_mart WHERE nivel_rendimiento = 'Muy Alto'
