-- uses: staff
SELECT puesto, count(*) AS n_employees, avg(antiguedad) AS mean_tenure, avg(sueldo) AS mean_sueldo,
       CASE WHEN count(DISTINCT antiguedad) > 1 THEN regr_slope(sueldo, antiguedad) END AS sueldo_per_year,
       CASE WHEN count(DISTINCT antiguedad) > 1 AND count(DISTINCT sueldo) > 1
            THEN corr(sueldo, antiguedad) END AS correlation
FROM staff GROUP BY puesto
