-- uses: archive_matches, sizes_from_7, archetype_graph
SELECT DISTINCT size, size_total FROM nodes
