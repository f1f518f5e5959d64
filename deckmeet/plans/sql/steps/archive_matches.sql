-- Archive rows with two complete decks as `matches`.
-- uses: duels
matches AS (
    SELECT *, array_to_string(list_sort(regexp_extract_all(players[1].deck, '(?s)..')), '') AS deck0,
        array_to_string(list_sort(regexp_extract_all(players[2].deck, '(?s)..')), '') AS deck1
    FROM duels WHERE length(players[1].deck) = 16 AND length(players[2].deck) = 16
)
