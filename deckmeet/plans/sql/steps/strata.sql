-- The seats of each deck per game mode and trophy band.
-- uses: archive_matches, deck_graph
strata AS (
    SELECT *, sum(seats) OVER (PARTITION BY game_mode, band) AS stratum_seats
    FROM (
        SELECT game_mode, floor((trophies0 + trophies1) / 2000) AS band, deck, count(*) AS seats
        FROM sides GROUP BY ALL
    )
)
