-- uses: feed_matches, deck_graph
SELECT 'clean' AS output, count(*) AS n_rows, NULL::BIGINT AS count_sum, NULL::BIGINT AS wins_sum FROM matches
UNION ALL SELECT 'nodes', count(*), coalesce(sum(seats), 0)::BIGINT, coalesce(sum(wins), 0)::BIGINT FROM decks
UNION ALL SELECT 'edges', count(*), coalesce(sum(count), 0)::BIGINT, coalesce(sum(wins), 0)::BIGINT FROM pairs
UNION ALL SELECT 'final', count(*), coalesce(sum(count), 0)::BIGINT, coalesce(sum(wins), 0)::BIGINT FROM deck_report
