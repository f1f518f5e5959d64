-- Each deck of eight different cards once per card, with the other seven as its core.
-- uses: archive_matches, deck_graph
variants AS (
    SELECT [c FOR c IN cards IF c != card] AS core, card, seats, wins / seats AS rate
    FROM (SELECT *, unnest(cards) AS card FROM decks WHERE list_unique(cards) = 8)
)
