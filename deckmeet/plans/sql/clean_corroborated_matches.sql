-- uses: buckets
SELECT DISTINCT raw FROM survivors
