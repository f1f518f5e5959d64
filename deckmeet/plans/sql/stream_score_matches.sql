-- uses: archive_matches, history
SELECT m.*, coalesce(e.count, 0)::BIGINT AS past_meetings, coalesce(e.wins, 0)::BIGINT AS past_source_wins,
    if(s.count >= 10 AND t.count >= 10, ((200 * s.count * t.count + total) // (2 * total)) / 100, NULL) AS prediction
FROM (SELECT match_id, least(deck0, deck1) AS source, greatest(deck0, deck1) AS target FROM matches) m
LEFT JOIN history e ON e.kind = 'edge' AND e.source = m.source AND e.target = m.target
LEFT JOIN history s ON s.kind = 'node' AND s.source = m.source
LEFT JOIN history t ON t.kind = 'node' AND t.source = m.target,
    (SELECT sum(count) AS total FROM history WHERE kind = 'node' AND length(source) = 16)
