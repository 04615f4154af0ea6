-- uses: staff
WITH centred AS (
    SELECT *, avg(sueldo) OVER title AS level, antiguedad - avg(antiguedad) OVER title AS extra_years
    FROM staff WINDOW title AS (PARTITION BY puesto)
), fit AS (
    SELECT coalesce(sum(extra_years * (sueldo - level)) / nullif(sum(extra_years ** 2), 0), 0) AS slope FROM centred
)
SELECT email, puesto, sueldo, antiguedad, expected_sueldo, sueldo / nullif(expected_sueldo, 0) AS pay_ratio
FROM (SELECT *, level + extra_years * (SELECT slope FROM fit) AS expected_sueldo FROM centred)
