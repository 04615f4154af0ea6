-- uses: landed_arrays
SELECT archivo_id, position, item ->> 'email' AS email, item ->> 'rendimiento' AS rendimiento,
       item ->> 'feedback_ultimo_mes' AS feedback_ultimo_mes,
       item ->> 'fecha_ultima_evaluacion' AS fecha_ultima_evaluacion
FROM (SELECT archivo_id, unnest(items) AS item, generate_subscripts(items, 1) AS position FROM landed_arrays)
