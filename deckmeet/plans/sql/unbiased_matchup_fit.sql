-- uses: deck_classes
SELECT game_mode, count(DISTINCT source) AS decks, count(source) AS pairs, count(*) FILTER (observed > 0) AS pairs_met,
    if(min(observed) < max(observed), corr(observed, expected), NULL) AS correlation,
    if(count(source) > 1, regr_slope(observed, expected), NULL) AS slope,
    if(count(source) > 1, regr_intercept(observed, expected), NULL) AS intercept
FROM (SELECT DISTINCT game_mode FROM class_pairs) LEFT JOIN (FROM class_pairs WHERE source != '') USING (game_mode)
GROUP BY game_mode
