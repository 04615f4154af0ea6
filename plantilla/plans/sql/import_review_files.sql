-- uses: landed_reviews
SELECT * EXCLUDE (position) FROM landed_reviews
