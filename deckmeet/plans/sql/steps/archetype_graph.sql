-- The archetypes, nodes, edges and report of `matches` at the given `sizes`, expanded match by match.
-- uses: deck_graph
parts AS (
    SELECT deck, size,
        array_to_string([cards[i + 1] FOR i IN range(8) IF (choice >> i) & 1 = 1], '') AS archetype
    FROM decks, range(256) AS choices(choice) JOIN sizes ON size = bit_count(choice)
),
nodes AS (
    SELECT size, archetype, count(*) AS count, count(*) FILTER (won) AS wins,
        sum(count(*)) OVER (PARTITION BY size)::BIGINT AS size_total
    FROM sides JOIN parts USING (deck) GROUP BY size, archetype
),
edges AS (
    SELECT a.size, least(a.archetype, b.archetype) AS source, greatest(a.archetype, b.archetype) AS target,
        count(*) AS count, count(*) FILTER (winner = if(a.archetype < b.archetype, 0, 1)) AS wins
    FROM matches JOIN parts a ON a.deck = deck0 JOIN parts b ON b.deck = deck1 AND b.size = a.size
    GROUP BY ALL
),
report AS (
    SELECT e.*, s.count AS count_source, t.count AS count_target,
        ((200::HUGEINT * s.count * t.count + s.size_total) // (2 * s.size_total)) / 100 AS prediction
    FROM edges e JOIN nodes s ON s.archetype = source JOIN nodes t ON t.archetype = target
    WHERE s.count >= 10 AND t.count >= 10
)
