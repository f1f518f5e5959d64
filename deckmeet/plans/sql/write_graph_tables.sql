-- uses: archive_matches, deck_graph
SELECT folder, array_to_string([
        replace(replace(replace(replace(replace(
            f, '%', '%25'), ';', '%3B'), chr(10), '%0A'), chr(13), '%0D'), chr(65279), '%EF%BB%BF')
        FOR f IN fields
    ], ';') AS raw
FROM (
    SELECT 'nodes' AS folder, [deck, seats::VARCHAR, wins::VARCHAR] AS fields FROM decks
    UNION ALL
    SELECT 'edges', [source, target, count::VARCHAR, wins::VARCHAR] FROM pairs
)
