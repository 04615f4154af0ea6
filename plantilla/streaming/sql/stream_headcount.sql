-- uses: current_staff
SELECT departamento, count(*) AS n_employees, sum(sueldo)::BIGINT AS total_sueldo
FROM current_staff GROUP BY departamento
