-- Compares every unknown address with every known one of a similar length. DuckDB's levenshtein counts bytes, so
-- it only narrows the field; the edit itself is checked on code points.
-- uses: judged_rows
WITH addresses AS (
    SELECT email, trim(ASCII_LOWER(email), ' ' || chr(9) || chr(160)) AS normal,
           bool_or(source_table = 'empleados') AS known, count(*) AS n_rows
    FROM judged_rows WHERE contains(email, '@') GROUP BY email
), candidates AS (
    SELECT o.email, k.email AS suggested_email, o.n_rows, o.normal AS a, k.normal AS b
    FROM addresses o JOIN addresses k ON k.known AND NOT o.known AND abs(length(o.normal) - length(k.normal)) <= 1
    WHERE (left(o.normal, 4) = left(k.normal, 4) OR substr(reverse(o.normal), 1, length(k.normal) - 5)
                                                    = substr(reverse(k.normal), 1, length(k.normal) - 5)
           OR length(k.normal) < 6)
      AND levenshtein(o.normal, k.normal) <= 4
)
SELECT email, suggested_email, (a <> b)::INTEGER AS distance, n_rows FROM candidates
WHERE list_bool_or([
    left(a, i) = left(b, i)
    AND (substr(a, i + 2) IN (substr(b, i + 1), substr(b, i + 2)) OR substr(a, i + 1) = substr(b, i + 2))
    FOR i IN range(length(a) + 1)
])
QUALIFY row_number() OVER (PARTITION BY email ORDER BY distance, suggested_email) = 1
