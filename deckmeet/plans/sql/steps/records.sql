-- The record of each popular deck against each other one.
-- uses: archive_matches, deck_graph
records AS (
    SELECT deck, rival, count(*) AS meetings, count(*) FILTER (won) AS wins,
        count(*) FILTER (winner = 1 - seat) AS losses
    FROM sides
    WHERE deck != rival AND deck IN (SELECT deck FROM decks WHERE seats >= 10)
        AND rival IN (SELECT deck FROM decks WHERE seats >= 10)
    GROUP BY ALL
)
