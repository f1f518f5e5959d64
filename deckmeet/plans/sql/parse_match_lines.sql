-- uses: accepted
SELECT line_id, seat, played_at, labels['game'] AS game, labels['mode'] AS game_mode, round_no,
    labels['type'] AS match_type, winner, winner = seat AS won, if(seat = 0, utag0, utag1) AS utag,
    texts['ctag'] AS ctag, integers['trophies'] AS trophies, integers['exp'] AS exp, integers['league'] AS league,
    integers['bestleague'] AS bestleague, if(seat = 0, deck0, deck1) AS deck, texts['evo'] AS evo,
    texts['tower'] AS tower, numbers['strength'] AS strength, integers['crown'] AS crown, numbers['elixir'] AS elixir,
    integers['touch'] AS touch, integers['score'] AS score
FROM (
    SELECT *,
        map_from_entries([(e.key, e.value ->> '$') FOR e IN outer_keys IF json_type(e.value) = 'VARCHAR']) AS labels,
        map_from_entries([(e.key, e.value ->> '$') FOR e IN own_keys IF json_type(e.value) = 'VARCHAR']) AS texts,
        map_from_entries([(e.key, try_cast(e.value AS INT)) FOR e IN own_keys IF json_type(e.value) LIKE '%BIGINT'])
            AS integers,
        map_from_entries([(e.key, try_cast(e.value AS DOUBLE)) FOR e IN own_keys
            IF json_type(e.value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')]) AS numbers
    FROM (
        SELECT *, map_entries(raw::JSON::MAP(VARCHAR, JSON)) AS outer_keys,
            map_entries(json_extract(raw, '$.players[' || seat || ']')::MAP(VARCHAR, JSON)) AS own_keys
        FROM accepted, (VALUES (0), (1)) AS seats(seat)
    )
)
