-- The required values of each line, and the first check that it fails.
-- uses: json_lines
line_values AS (
    SELECT line_id, name, json_type(doc, path) AS kind,
        CASE kind WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN '' WHEN 'OBJECT' THEN ''
            ELSE json_extract_string(doc, path) END AS text,
        CASE WHEN kind = 'BOOLEAN' THEN (text = 'true')::INT
            WHEN kind IS NOT NULL THEN coalesce(try_cast(trunc(try_cast(text AS DOUBLE)) AS INT), 0) END AS number
    FROM json_lines, (VALUES
        ('date', '$.date'), ('round', '$.round'), ('winner', '$.winner'),
        ('utag0', '$.players[0].utag'), ('deck0', '$.players[0].deck'),
        ('utag1', '$.players[1].utag'), ('deck1', '$.players[1].deck')) AS paths(name, path)
),
decoded AS (
    SELECT *, doc IS NOT NULL AS is_json,
        CASE WHEN json_type(doc, '$.players') = 'ARRAY'
            THEN json_array_length(doc, '$.players')::INT END AS player_count,
        CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z')
            AND date_text >= '0001' THEN try_cast(left(rtrim(date_text, 'Z'), 26) AS TIMESTAMP) END AS played_at
    FROM json_lines JOIN (
        SELECT line_id, max(text) FILTER (name = 'date') AS date_text,
            max(number) FILTER (name = 'round') AS round_no, max(number) FILTER (name = 'winner') AS winner,
            max(text) FILTER (name = 'utag0') AS utag0, max(text) FILTER (name = 'deck0') AS deck0,
            max(text) FILTER (name = 'utag1') AS utag1, max(text) FILTER (name = 'deck1') AS deck1
        FROM line_values GROUP BY line_id
    ) USING (line_id)
),
screened AS MATERIALIZED (
    SELECT * EXCLUDE (doc), least(utag0, utag1) AS tag_lo, greatest(utag0, utag1) AS tag_hi, CASE
        WHEN NOT is_json THEN 'INVALID_JSON'
        WHEN player_count IS DISTINCT FROM 2 OR round_no IS NULL OR winner IS NULL
            OR (date_text || utag0 || utag1 || deck0 || deck1) IS NULL THEN 'INVALID_FIELDS'
        WHEN length(deck0) != 16 OR length(deck1) != 16 THEN 'INVALID_DECK_SIZE'
        WHEN played_at IS NULL THEN 'INVALID_DATE'
        ELSE 'VALID' END AS reason
    FROM decoded
)
