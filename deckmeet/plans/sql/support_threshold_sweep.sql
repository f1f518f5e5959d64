-- uses: archive_matches, deck_graph
SELECT min_count, (SELECT count(*) FROM decks WHERE seats >= min_count) AS decks, count(count) AS pairs,
    coalesce(sum(count), 0)::BIGINT AS meetings,
    if(min(count) < max(count) AND min(prediction) < max(prediction), corr(count, prediction), NULL) AS correlation
FROM unnest([1, 2, 5, 10, 20, 50, 100]) AS thresholds(min_count)
LEFT JOIN pairs ON least(count_source, count_target) >= min_count
GROUP BY min_count
