-- The stored nodes and edges summed over all runs.
-- uses: stored_graph
history AS (SELECT kind, source, target, sum(count) AS count, sum(wins) AS wins FROM stored GROUP BY ALL)
