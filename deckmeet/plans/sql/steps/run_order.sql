-- Each stored run but the first, with the run before it.
run_order AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id
    FROM (SELECT run_id FROM node_lines UNION SELECT run_id FROM edge_lines)
    QUALIFY previous_run_id IS NOT NULL
)
