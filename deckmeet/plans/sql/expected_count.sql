-- uses: archive_matches, deck_graph
SELECT * FROM deck_report
