-- uses: archive_matches, deck_graph
SELECT a.deck AS deck_a, b.deck AS deck_b, len(list_intersect(a.cards, b.cards))::INT AS shared
FROM decks a JOIN decks b ON a.deck < b.deck
WHERE a.seats >= 10 AND b.seats >= 10 AND shared >= 6
