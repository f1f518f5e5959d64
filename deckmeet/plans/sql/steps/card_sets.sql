-- Every set of different cards that some seat holds.
-- uses: archive_matches, deck_graph
card_sets AS (
    SELECT [held[i + 1] FOR i IN range(8) IF (choice >> i) & 1 = 1] AS cards,
        sum(seats)::BIGINT AS seats, sum(wins)::BIGINT AS wins
    FROM (SELECT list_sort(list_distinct(cards)) AS held, seats, wins FROM decks), range(1, 256) AS choices(choice)
    WHERE choice < 1 << len(held)
    GROUP BY 1
),
extensions AS (
    SELECT [c FOR c IN cards IF c != card] AS rest, card, seats FROM (SELECT *, unnest(cards) AS card FROM card_sets)
)
