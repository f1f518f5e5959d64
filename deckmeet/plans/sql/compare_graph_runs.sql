-- uses: stored_graph, run_order
SELECT run_id, previous_run_id, kind, source, target,
    CASE WHEN previous_count IS NULL THEN 'added' WHEN count IS NULL THEN 'removed' ELSE 'changed' END AS change,
    count, wins, previous_count, previous_wins
FROM (
    SELECT r.run_id, previous_run_id, kind, source, target,
        (sum(s.count) FILTER (s.run_id = r.run_id))::BIGINT AS count,
        (sum(s.wins) FILTER (s.run_id = r.run_id))::BIGINT AS wins,
        (sum(s.count) FILTER (s.run_id = previous_run_id))::BIGINT AS previous_count,
        (sum(s.wins) FILTER (s.run_id = previous_run_id))::BIGINT AS previous_wins
    FROM run_order r JOIN stored s ON s.run_id IN (r.run_id, previous_run_id)
    GROUP BY ALL
)
WHERE count IS DISTINCT FROM previous_count OR wins IS DISTINCT FROM previous_wins
