-- uses: duels
SELECT game_mode, gap_from, count(*) AS matches, count(*) / sum(count(*)) OVER (PARTITION BY game_mode) AS share,
    avg(abs(lead)) AS mean_gap,
    count(*) FILTER (lead > 0 AND winner = 0 OR lead < 0 AND winner = 1) AS favourite_wins,
    count(*) FILTER (lead > 0 AND winner = 1 OR lead < 0 AND winner = 0) AS outsider_wins
FROM (
    SELECT *, list_max([start FOR start IN [0, 1, 100, 300, 1000] IF start <= abs(lead)]) AS gap_from
    FROM (SELECT *, trophies0 - trophies1 AS lead FROM duels) WHERE lead IS NOT NULL
)
GROUP BY game_mode, gap_from
