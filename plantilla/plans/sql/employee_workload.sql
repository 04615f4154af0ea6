-- uses: staff, bookings
WITH hours AS (SELECT email, proyecto, sum(horas_trabajadas) AS horas FROM bookings GROUP BY email, proyecto)
SELECT email, departamento, coalesce(sum(horas), 0)::BIGINT AS total_horas, count(proyecto) AS n_proyectos,
       first(proyecto ORDER BY horas DESC, proyecto) FILTER (proyecto IS NOT NULL) AS main_proyecto,
       rank() OVER (PARTITION BY departamento ORDER BY total_horas DESC) AS workload_rank
FROM staff LEFT JOIN hours USING (email) GROUP BY email, departamento
