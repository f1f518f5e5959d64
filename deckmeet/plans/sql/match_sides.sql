-- uses: archive_matches, deck_graph
SELECT match_id, seat, deck, won FROM sides
