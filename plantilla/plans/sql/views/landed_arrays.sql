-- The uploads that are one JSON array of objects. DuckDB lets a trailing comma pass; JSON does not.
WITH parsed AS (
    SELECT archivo_id, CASE WHEN json_valid(contenido) THEN contenido END AS document FROM evaluaciones_json
    WHERE NOT regexp_matches(regexp_replace(contenido, '"(?:[^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]')
)
SELECT archivo_id, json_extract(document, '$[*]') AS items FROM parsed
WHERE json_type(document) = 'ARRAY' AND len([i FOR i IN items IF json_type(i) IS DISTINCT FROM 'OBJECT']) = 0
