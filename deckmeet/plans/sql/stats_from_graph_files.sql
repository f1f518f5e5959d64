-- uses: stored_graph
SELECT run_id, size, source, target, count, wins, count_source, count_target,
    ((200::HUGEINT * count_source * count_target + total) // (2 * total)) / 100 AS prediction
FROM stored
JOIN (SELECT run_id, source, max(count) AS count_source FROM stored WHERE kind = 'node' GROUP BY ALL)
    USING (run_id, source)
JOIN (SELECT run_id, source AS target, max(count) AS count_target FROM stored WHERE kind = 'node' GROUP BY ALL)
    USING (run_id, target)
JOIN (SELECT run_id, size, sum(count) AS total FROM stored WHERE kind = 'node' GROUP BY ALL) USING (run_id, size)
WHERE kind = 'edge' AND count_source >= 10 AND count_target >= 10
