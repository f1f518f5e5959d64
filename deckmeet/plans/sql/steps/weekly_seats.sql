-- Each seat with the seats of its deck, and of all decks, in its week and game mode.
-- uses: archive_matches, deck_graph
weekly_seats AS (
    SELECT *, count(*) OVER (PARTITION BY week, game_mode, deck) AS seats,
        count(*) OVER (PARTITION BY week, game_mode) AS total
    FROM sides
)
