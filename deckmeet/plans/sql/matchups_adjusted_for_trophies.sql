-- uses: strata
SELECT source, target, count, expected AS plain,
    sum(s.seats * t.seats / s.stratum_seats / if(source = target, 2, 1)) AS adjusted
FROM pairs JOIN strata s ON s.deck = source
JOIN strata t ON t.deck = target AND t.game_mode = s.game_mode AND t.band IS NOT DISTINCT FROM s.band
WHERE count_source >= 10 AND count_target >= 10
GROUP BY ALL
