-- uses: season_excess
SELECT game_mode, old_matches, new_matches, count(DISTINCT source) AS decks, count(source) AS pairs,
    if(min(old_excess) < max(old_excess) AND min(new_excess) < max(new_excess), corr(old_excess, new_excess), NULL)
        AS correlation
FROM (
    SELECT game_mode, count(*) FILTER (season = 'old') AS old_matches, count(*) FILTER (season = 'new') AS new_matches
    FROM seasons GROUP BY game_mode
) LEFT JOIN season_excess USING (game_mode)
GROUP BY game_mode, old_matches, new_matches
