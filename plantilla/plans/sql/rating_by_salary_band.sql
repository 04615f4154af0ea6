-- uses: employee_mart
SELECT departamento, categoria_sueldo,
       count(*) FILTER (rendimiento = 'Bajo') AS n_bajo, count(*) FILTER (rendimiento = 'Medio') AS n_medio,
       count(*) FILTER (rendimiento = 'Alto') AS n_alto, count(*) FILTER (rendimiento = 'Muy Alto') AS n_muy_alto,
       count(*) FILTER (NOT RATED(rendimiento)) AS n_other, n_muy_alto / count(*) AS share_muy_alto
FROM employee_mart GROUP BY departamento, categoria_sueldo
