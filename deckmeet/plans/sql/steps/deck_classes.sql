-- The seats of each game mode by deck class, all rare decks being one class, and every pair of classes.
-- uses: archive_matches, deck_graph
classed AS (
    SELECT match_id, game_mode, if(count(*) OVER (PARTITION BY game_mode, deck) >= 10, deck, '') AS class FROM sides
),
classes AS (
    SELECT game_mode, class, count(*) AS seats, sum(count(*)) OVER (PARTITION BY game_mode) AS all_seats
    FROM classed GROUP BY game_mode, class
),
class_pairs AS (
    SELECT game_mode, source, target, expected, count(match_id) AS observed
    FROM (
        SELECT game_mode, a.class AS source, b.class AS target,
            a.seats * b.seats / a.all_seats / if(a.class = b.class, 2, 1) AS expected
        FROM classes a JOIN classes b USING (game_mode) WHERE a.class <= b.class
    ) LEFT JOIN (
        SELECT game_mode, match_id, min(class) AS source, max(class) AS target FROM classed GROUP BY ALL
    ) USING (game_mode, source, target)
    GROUP BY ALL
)
