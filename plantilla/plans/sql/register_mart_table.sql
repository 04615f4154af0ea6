-- uses: publish_mart
SELECT * EXCLUDE (departamento), departamento FROM publish_mart
