-- uses: archive_matches, deck_graph
SELECT level, game_mode, league, sum(n)::BIGINT AS seats, count(*) AS decks, max(share) AS top_share,
    exp(-sum(share * ln(share))) AS effective_decks
FROM (
    SELECT *, n / sum(n) OVER (PARTITION BY level, game_mode, league) AS share
    FROM (
        SELECT CASE WHEN m IS NULL THEN 'all' WHEN l IS NULL THEN 'mode' ELSE 'league' END AS level,
            coalesce(m, '') AS game_mode, coalesce(l, -1) AS league, count(*) AS n
        FROM (SELECT deck, game_mode AS m, coalesce(players[seat + 1].league, -1) AS l FROM sides)
        GROUP BY deck, ROLLUP (m, l)
    )
)
GROUP BY ALL
