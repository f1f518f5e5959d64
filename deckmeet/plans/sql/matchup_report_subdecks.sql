-- uses: feed_matches, sizes_from_7, archetype_graph
SELECT * FROM report
