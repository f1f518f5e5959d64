-- uses: archive_matches, sizes_from_7, archetype_graph
SELECT 'node' AS kind, size, archetype AS source, '' AS target, count, wins FROM nodes
UNION ALL
SELECT 'edge', * FROM edges
