-- uses: feed_matches, deck_graph
SELECT * FROM deck_report
