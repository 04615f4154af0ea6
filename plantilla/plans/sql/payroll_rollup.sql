-- uses: staff
SELECT CASE grouping(departamento, puesto) WHEN 0 THEN 'puesto' WHEN 1 THEN 'departamento'
            ELSE 'total' END AS total_level,
       departamento, puesto, count(*) AS n_employees, sum(sueldo)::BIGINT AS total_sueldo, avg(sueldo) AS mean_sueldo,
       min(sueldo) AS min_sueldo, max(sueldo) AS max_sueldo
FROM staff GROUP BY ROLLUP (departamento, puesto) HAVING count(*) > 0
