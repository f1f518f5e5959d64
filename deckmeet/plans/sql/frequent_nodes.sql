-- uses: archive_matches, sizes_from_7, archetype_graph
SELECT size, archetype, count, wins FROM nodes WHERE count >= 10
