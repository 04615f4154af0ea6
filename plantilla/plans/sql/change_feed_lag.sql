WITH once AS (
    SELECT cambio_id, date_trunc('month', recibido)::DATE AS month_start, count(*) AS deliveries,
           floor((floor(epoch(recibido)) - floor(epoch(vigente_desde))) / 3600)::BIGINT AS lag_hours
    FROM empleados_cambios WHERE vigente_desde IS NOT NULL GROUP BY ALL
)
SELECT month_start, count(*) AS n_changes, sum(deliveries - 1)::BIGINT AS n_redeliveries,
       quantile_cont(lag_hours, 0.5) AS median_hours, quantile_cont(lag_hours, 0.95) AS p95_hours,
       max(lag_hours) AS max_hours
FROM once GROUP BY month_start
