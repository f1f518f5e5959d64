-- uses: archive_matches, deck_graph
SELECT * EXCLUDE (prediction) FROM deck_report
