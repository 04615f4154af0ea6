-- uses: staff
WITH differences AS (
    SELECT a.departamento, sum(abs(a.sueldo - b.sueldo)) AS spread
    FROM staff a JOIN staff b ON a.departamento IS NOT DISTINCT FROM b.departamento GROUP BY a.departamento
)
SELECT s.departamento, count(*) AS n_employees, quantile_cont(sueldo, 0.1) AS p10, quantile_cont(sueldo, 0.5) AS p50,
       quantile_cont(sueldo, 0.9) AS p90, any_value(spread) / (2 * count(*) * sum(sueldo)) AS gini
FROM staff s JOIN differences d ON s.departamento IS NOT DISTINCT FROM d.departamento GROUP BY s.departamento
