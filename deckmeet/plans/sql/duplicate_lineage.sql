-- uses: lineage
SELECT * FROM lineage
