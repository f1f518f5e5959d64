-- uses: archive_matches, sizes_from_7, archetype_graph
SELECT a.size, least(a.archetype, b.archetype) AS source, greatest(a.archetype, b.archetype) AS target, count,
    CASE WHEN a.archetype < b.archetype THEN own WHEN a.archetype > b.archetype THEN other ELSE second END AS wins
FROM (
    SELECT deck, rival, count(*) AS count, count(*) FILTER (won) AS own,
        count(*) FILTER (winner = 1 - seat) AS other, count(*) FILTER (winner = 1) AS second
    FROM sides WHERE deck < rival OR deck = rival AND seat = 1 GROUP BY ALL
) p JOIN parts a ON a.deck = p.deck JOIN parts b ON b.deck = p.rival AND b.size = a.size
