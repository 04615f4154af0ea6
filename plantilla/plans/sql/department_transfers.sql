-- uses: employee_history
WITH moves AS (
    SELECT a.departamento AS from_departamento, b.departamento AS to_departamento,
           a.puesto IS DISTINCT FROM b.puesto AS new_title, AS_INTEGER(a.sueldo) AS old, AS_INTEGER(b.sueldo) AS new
    FROM employee_history a JOIN employee_history b ON a.email = b.email AND a.valid_to = b.valid_from
    WHERE a.departamento IS DISTINCT FROM b.departamento
)
SELECT from_departamento, to_departamento, count(*) AS n_transfers, count(*) FILTER (new_title) AS n_new_titles,
       avg(new - old) FILTER (old BETWEEN 15000 AND 120000 AND new BETWEEN 15000 AND 120000) AS mean_raise
FROM moves GROUP BY ALL
