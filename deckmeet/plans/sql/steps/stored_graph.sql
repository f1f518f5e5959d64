-- The stored node and edge lines, and the readable ones of both as one table.
node_rows AS (
    SELECT run_id, f[1] AS source, try_cast(f[2] AS BIGINT) AS count,
        coalesce(if(regexp_full_match(f[3], '\d+'), try_cast(f[3] AS BIGINT), 0), 0) AS wins,
        len(f) >= 3 AND regexp_full_match(f[2], '\d+') AND count NOT NULL AS readable
    FROM (SELECT run_id, string_split(rtrim(raw, ';'), ';') AS f FROM node_lines)
),
edge_rows AS (
    SELECT run_id, f[1] AS source, f[2] AS target, try_cast(f[3] AS BIGINT) AS count, try_cast(f[4] AS BIGINT) AS wins,
        len(f) >= 4 AND regexp_full_match(f[3], '\d+') AND regexp_full_match(f[4], '\d+')
            AND count NOT NULL AND wins NOT NULL AS readable
    FROM (SELECT run_id, string_split(rtrim(raw, ';'), ';') AS f FROM edge_lines)
),
stored AS (
    SELECT run_id, 'node' AS kind, (length(source) // 2)::INT AS size, source, '' AS target, count, wins
    FROM node_rows WHERE readable
    UNION ALL
    SELECT run_id, 'edge', (length(source) // 2)::INT, source, target, count, wins FROM edge_rows WHERE readable
)
