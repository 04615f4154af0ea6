-- uses: usable_changes
SELECT *, (sum(n_joined - n_left) OVER (PARTITION BY departamento ORDER BY month_start))::BIGINT AS net_to_date
FROM (
    SELECT departamento, date_trunc('month', vigente_desde)::DATE AS month_start,
           count(*) FILTER (operacion = 'alta') AS n_joined, count(*) FILTER (operacion = 'baja') AS n_left
    FROM usable_changes WHERE operacion <> 'cambio' GROUP BY ALL
)
