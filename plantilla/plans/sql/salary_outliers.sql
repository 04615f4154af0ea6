-- uses: staff
SELECT email, puesto, sueldo, quantile_cont(sueldo, 0.25) OVER title AS q1,
       quantile_cont(sueldo, 0.75) OVER title AS q3,
       CASE WHEN sueldo < q1 - 1.5 * (q3 - q1) THEN 'low' WHEN sueldo > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
FROM staff WINDOW title AS (PARTITION BY puesto) QUALIFY side IS NOT NULL
