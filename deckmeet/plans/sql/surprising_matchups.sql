-- uses: archive_matches, deck_graph
SELECT (row_number() OVER (ORDER BY round(z, 9) DESC, source, target))::INT AS position, *
FROM (
    SELECT source, target, count, expected, (count - expected) / sqrt(expected) AS z
    FROM pairs WHERE count_source >= 10 AND count_target >= 10
)
QUALIFY position <= 100
