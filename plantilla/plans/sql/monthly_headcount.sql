-- The staff are recounted from scratch at the end of each month.
-- uses: first_employees, usable_changes
WITH records AS (
    SELECT email, NULL::TIMESTAMP AS moment, 0 AS cambio_id, 'alta' AS operacion, departamento, sueldo, antiguedad
    FROM first_employees
    UNION ALL SELECT email, vigente_desde, cambio_id, operacion, departamento, sueldo, antiguedad FROM usable_changes
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(moment)), max(moment), INTERVAL 1 MONTH))::DATE AS month_start
    FROM records
    UNION ALL SELECT NULL
), in_force AS (
    SELECT * FROM months JOIN records ON moment IS NULL OR date_trunc('month', moment) <= month_start
    QUALIFY row_number() OVER (PARTITION BY month_start, email ORDER BY moment DESC NULLS LAST, cambio_id DESC) = 1
)
SELECT departamento, month_start, count(*) AS n_employees, sum(AS_INTEGER(sueldo))::BIGINT AS total_sueldo
FROM in_force
WHERE operacion <> 'baja' AND AS_INTEGER(sueldo) BETWEEN 15000 AND 120000 AND AS_INTEGER(antiguedad) BETWEEN 0 AND 30
GROUP BY ALL
