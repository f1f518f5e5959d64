-- uses: archive_matches, sizes_from_1, archetype_graph
SELECT * FROM nodes WHERE count >= 10
