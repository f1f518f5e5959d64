-- uses: duels
SELECT game_mode, count(*) AS matches, count(wait) AS rematches, count(*) FILTER (wait <= 3600) AS within_hour,
    median(wait) AS median_wait_s
FROM (
    SELECT game_mode, (epoch_us(played_at) - max(epoch_us(played_at)) OVER (
        PARTITION BY least(utag0, utag1), greatest(utag0, utag1) ORDER BY epoch_us(played_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 3000001 PRECEDING)) / 1e6 AS wait
    FROM duels WHERE utag0 != utag1 AND round_no = 0
)
GROUP BY game_mode
