-- uses: feed_matches, sizes_from_6, archetype_graph
SELECT size, count(count) AS report_rows, coalesce(sum(count), 0)::BIGINT AS meetings,
    if(min(count) < max(count) AND min(prediction) < max(prediction), corr(count, prediction), NULL) AS correlation,
    if(min(prediction) < max(prediction), regr_slope(count, prediction), NULL) AS slope,
    if(min(prediction) < max(prediction), regr_intercept(count, prediction), NULL) AS intercept,
    max(greatest(count, prediction)) AS max_value
FROM (SELECT size FROM sizes UNION ALL SELECT 0)
LEFT JOIN (SELECT unnest([size, 0]) AS size, count, prediction FROM report) USING (size)
GROUP BY size
