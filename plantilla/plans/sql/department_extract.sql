-- uses: publish_mart
SELECT * FROM publish_mart WHERE departamento = 'I+D/Calidad'
