-- uses: stored_graph
SELECT kind, size, source, target, sum(count)::BIGINT AS count, sum(wins)::BIGINT AS wins FROM stored GROUP BY ALL
