-- uses: employee_mart
WITH people AS (
    SELECT departamento, count(*) OVER alike AS n_alike,
           count(DISTINCT [nivel_rendimiento]) OVER alike = 1 AS shares_rating
    FROM employee_mart WINDOW alike AS (PARTITION BY departamento, puesto, antiguedad, rol)
)
SELECT departamento, count(*) AS n_people, count(*) FILTER (n_alike = 1) AS n_unique,
       count(*) FILTER (n_alike < 5) AS n_in_small_groups, count(*) FILTER (shares_rating) AS n_rating_exposed
FROM people GROUP BY departamento
