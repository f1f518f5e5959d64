-- The seats, decks, deck pairs and full-deck report of `matches`.
sides AS (
    SELECT *, 0 AS seat, deck0 AS deck, deck1 AS rival, winner = 0 AS won FROM matches
    UNION ALL
    SELECT *, 1, deck1, deck0, winner = 1 FROM matches
),
decks AS (
    SELECT deck, regexp_extract_all(deck, '(?s)..') AS cards, count(*) AS seats, count(*) FILTER (won) AS wins
    FROM sides GROUP BY deck
),
pairs AS (
    SELECT p.*, s.seats AS count_source, t.seats AS count_target,
        ((200::HUGEINT * s.seats * t.seats + all_seats) // (2 * all_seats)) / 100 AS prediction,
        s.seats * t.seats / all_seats / if(source = target, 2, 1) AS expected
    FROM (
        SELECT least(deck0, deck1) AS source, greatest(deck0, deck1) AS target, count(*) AS count,
            count(*) FILTER (winner = if(deck0 < deck1, 0, 1)) AS wins
        FROM matches GROUP BY ALL
    ) p JOIN decks s ON s.deck = source JOIN decks t ON t.deck = target, (SELECT count(*) AS all_seats FROM sides)
),
deck_report AS (
    SELECT source, target, count, wins, count_source, count_target, prediction
    FROM pairs WHERE count_source >= 10 AND count_target >= 10
)
