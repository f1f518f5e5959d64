-- uses: archive_matches, sizes_from_6, archetype_graph
SELECT source, target, count AS meetings FROM edges
WHERE size = 6 AND count >= greatest(5, (SELECT count(*) FROM matches) / 500)
