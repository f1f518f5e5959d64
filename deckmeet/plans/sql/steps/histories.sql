-- The seats of known players in order, each with the signed length of the run that it ends.
-- uses: archive_matches, deck_graph
player_seats AS (
    SELECT *, players[seat + 1] AS player, players[seat + 1].utag AS utag, players[2 - seat].utag AS opponent,
        row_number() OVER (PARTITION BY players[seat + 1].utag ORDER BY played_at, match_id, seat) AS turn
    FROM sides WHERE players[seat + 1].utag IS NOT NULL
),
histories AS (
    SELECT *, if(won, 1, -1) * row_number() OVER (PARTITION BY utag, won, island ORDER BY turn) AS run
    FROM (SELECT *, turn - row_number() OVER (PARTITION BY utag, won ORDER BY turn) AS island FROM player_seats)
)
