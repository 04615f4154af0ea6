WITH doubtful AS (
    SELECT *, trim(fecha_ultima_evaluacion, ' ') AS written FROM evaluaciones
    WHERE FILLED(fecha_ultima_evaluacion) AND AS_DAY(fecha_ultima_evaluacion) IS NULL
), read AS (
    SELECT *, CASE WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4}') THEN try_strptime(written, '%d/%m/%Y')
                   WHEN regexp_full_match(written, '\d{4}-\d\d?-\d\d?([T ]\d\d:\d\d.*)?')
                   THEN try_strptime(regexp_extract(written, '[\d-]+'), '%Y-%m-%d') END::DATE AS read_as
    FROM doubtful
)
SELECT seq, email, fecha_ultima_evaluacion, CASE WHEN year(read_as) > 0 THEN read_as END AS suggested_date FROM read
