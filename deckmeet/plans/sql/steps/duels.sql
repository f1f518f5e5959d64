-- Archive rows with exactly two players.
duels AS (
    SELECT match_id, played_at, coalesce(game_mode, 'unknown') AS game_mode, coalesce(round_no, 0) AS round_no,
        coalesce(winner, 0) AS winner, players, players[1].utag AS utag0, players[2].utag AS utag1,
        players[1].trophies::BIGINT AS trophies0, players[2].trophies::BIGINT AS trophies1,
        date_trunc('week', played_at)::DATE AS week
    FROM match_archive WHERE len(players) = 2
)
