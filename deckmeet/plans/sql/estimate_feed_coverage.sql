-- uses: lineage
SELECT day, game_mode, count(*) AS matches, count(*) FILTER (reporters = 2) AS by_both,
    count(*) FILTER (reporters = 1) AS by_one,
    if(by_both > 0, greatest((by_one + 2 * by_both) ** 2 / (4 * by_both), matches), NULL) AS estimated_matches,
    matches / estimated_matches AS coverage
FROM (
    SELECT kept.played_at::DATE AS day,
        if(json_type(kept.raw, '$.mode') = 'VARCHAR', json_extract_string(kept.raw, '$.mode'), 'unknown') AS game_mode,
        count(DISTINCT own.reporter) FILTER (own.reporter IN (kept.tag_lo, kept.tag_hi)) AS reporters
    FROM (SELECT line_id, kept_line_id FROM lineage UNION ALL SELECT line_id, line_id FROM clean) AS traced
    JOIN match_lines AS own USING (line_id)
    JOIN clean AS kept ON kept.line_id = traced.kept_line_id
    WHERE kept.tag_lo != kept.tag_hi
    GROUP BY kept.line_id, day, game_mode
)
GROUP BY day, game_mode
