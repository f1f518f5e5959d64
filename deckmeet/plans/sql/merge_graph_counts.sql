-- uses: stored_graph, archive_matches, deck_graph
SELECT kind, source, target, sum(count)::BIGINT AS count, sum(wins)::BIGINT AS wins
FROM (
    SELECT kind, source, target, count, wins FROM stored
    UNION ALL SELECT 'node', deck, '', seats, wins FROM decks
    UNION ALL SELECT 'edge', source, target, count, wins FROM pairs
)
GROUP BY ALL
