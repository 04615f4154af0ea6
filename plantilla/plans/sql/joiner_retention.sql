-- uses: usable_changes
WITH past AS (
    SELECT * FROM usable_changes WHERE vigente_desde::DATE <= DATE '2025-12-31'
), joiners AS (
    SELECT * FROM past WHERE operacion = 'alta'
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY vigente_desde, cambio_id) = 1
), stays AS (
    SELECT j.departamento, min(x.vigente_desde) IS NOT NULL AS has_left,
           coalesce(min(x.vigente_desde)::DATE, DATE '2025-12-31') - j.vigente_desde::DATE AS days
    FROM joiners j LEFT JOIN past x ON x.email = j.email AND x.operacion = 'baja'
                                   AND (x.vigente_desde, x.cambio_id) > (j.vigente_desde, j.cambio_id)
    GROUP BY j.email, j.departamento, j.vigente_desde
), daily AS (
    SELECT departamento, day, count(*) AS n_at_risk, count(*) FILTER (has_left AND days = day) AS n_left
    FROM (SELECT *, unnest(range(days + 1)) AS day FROM stays) GROUP BY ALL
), periods AS (
    SELECT departamento, (day // 30)::INTEGER AS period, max(n_at_risk) AS n_at_risk, sum(n_left)::BIGINT AS n_left,
           product(1 - daily.n_left / daily.n_at_risk) AS survived
    FROM daily GROUP BY ALL
)
SELECT * EXCLUDE (survived), product(survived) OVER (PARTITION BY departamento ORDER BY period) AS retained FROM periods
