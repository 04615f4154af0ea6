-- uses: publish_mart
SELECT * EXCLUDE (rendimiento) FROM publish_mart
