-- uses: register_mart_table
SELECT *, 'antigüedad' AS tenure_column FROM register_mart_table
