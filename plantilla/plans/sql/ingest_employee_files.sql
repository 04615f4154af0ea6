-- uses: landed_employees
SELECT * EXCLUDE (position) FROM landed_employees
