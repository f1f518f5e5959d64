-- uses: histories
SELECT utag, min(played_at) AS started_at, max(played_at) AS ended_at, count(*) AS seats,
    count(*) FILTER (won) AS wins, count(DISTINCT deck) AS decks
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY utag ORDER BY turn) AS sitting
    FROM (
        SELECT *, played_at > lag(played_at) OVER (PARTITION BY utag ORDER BY turn) + INTERVAL 30 MINUTES AS opens
        FROM player_seats
    )
)
GROUP BY utag, sitting
