-- uses: archive_matches, deck_graph
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY seats DESC, deck))::INT AS position,
    deck, seats, wins
FROM (
    SELECT time_bucket(INTERVAL 6 HOURS, played_at) - to_hours(6 * back) AS window_start, deck,
        count(*) AS seats, count(*) FILTER (won) AS wins
    FROM sides, range(4) AS steps(back) GROUP BY ALL
)
QUALIFY position <= 5
