-- uses: publish_mart
SELECT departamento, count(*) AS n_employees FROM publish_mart GROUP BY departamento
