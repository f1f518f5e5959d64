-- The valid lines, with sorted decks.
-- uses: screened
accepted AS (
    SELECT * REPLACE (array_to_string(cards0, '') AS deck0, array_to_string(cards1, '') AS deck1),
        list_unique(cards0) = 8 AND list_unique(cards1) = 8 AS has_distinct_cards
    FROM (
        SELECT *, list_sort(regexp_extract_all(deck0, '(?s)..')) AS cards0,
            list_sort(regexp_extract_all(deck1, '(?s)..')) AS cards1
        FROM screened WHERE reason = 'VALID'
    )
)
