-- uses: publish_mart
SELECT column_name,
       CASE WHEN column_name IN ('sueldo', 'antiguedad', 'horas_trabajadas') THEN 'int' ELSE 'string' END AS data_type,
       column_name = 'departamento' AS is_partition,
       n_filled
FROM (SELECT count(COLUMNS(*)) FROM publish_mart) UNPIVOT (n_filled FOR column_name IN (COLUMNS(*)))
