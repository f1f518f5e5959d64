-- uses: buckets
SELECT * FROM survivors
