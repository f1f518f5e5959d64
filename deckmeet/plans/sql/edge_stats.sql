-- uses: archive_matches, deck_graph
SELECT 8 AS size, source, target, count, wins FROM pairs
