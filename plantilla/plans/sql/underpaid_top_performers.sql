-- uses: employee_mart
SELECT email, departamento, puesto, sueldo, quantile_cont(sueldo, 0.5) OVER (PARTITION BY puesto) AS median_sueldo,
       median_sueldo - sueldo AS shortfall
FROM employee_mart QUALIFY rendimiento = 'Muy Alto' AND shortfall > 0
