-- uses: archive_matches, single_cards, archetype_graph
SELECT source, target, e.count, e.wins,
    s.count * t.count / (SELECT count(*) FROM sides) / if(source = target, 2, 1) AS expected
FROM edges e JOIN nodes s ON s.archetype = source JOIN nodes t ON t.archetype = target
