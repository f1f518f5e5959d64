-- uses: json_lines
SELECT scope, entry.key AS field,
    CASE coalesce(json_type(entry.value), 'NULL') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
    count(*) AS occurrences, count(DISTINCT line_id) AS lines,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (
    SELECT line_id, received_at, scope,
        unnest(map_entries(if(json_type(holder) = 'OBJECT', holder, NULL)::MAP(VARCHAR, JSON))) AS entry
    FROM (
        SELECT line_id, received_at, 'match' AS scope, doc AS holder FROM json_lines
        UNION ALL
        SELECT line_id, received_at, 'player', unnest(json_extract(doc, '$.players[*]')) FROM json_lines
    )
)
GROUP BY ALL
