-- uses: archive_matches, deck_graph
SELECT s.deck AS source, t.deck AS target, s.seats AS count_source, t.seats AS count_target,
    ((200::HUGEINT * s.seats * t.seats + total) // (2 * total)) / 100 AS prediction
FROM decks s, decks t, (SELECT count(*) AS total FROM sides)
WHERE s.deck < t.deck AND s.seats >= 10 AND t.seats >= 10 AND s.seats * t.seats >= total
    AND NOT EXISTS (SELECT 1 FROM pairs WHERE pairs.source = s.deck AND pairs.target = t.deck)
