-- uses: publish_mart
SELECT * FROM publish_mart WHERE nivel_rendimiento = 'Muy Alto' ORDER BY email LIMIT 10
