SELECT vigente_desde::DATE AS change_day, operacion,
       count(*) FILTER (recibido <= vigente_desde + INTERVAL 168 HOURS) AS n_on_time, count(*) - n_on_time AS n_late
FROM (SELECT DISTINCT * FROM empleados_cambios) WHERE vigente_desde IS NOT NULL GROUP BY change_day, operacion
