-- The kept `candidates`: from each key's first time, hop to the first time beyond the threshold.
times AS (SELECT DISTINCT seconds, tag_lo, tag_hi, round_no, played_at FROM candidates),
hops AS MATERIALIZED (
    SELECT a.*, b.played_at AS next_at
    FROM times a ASOF JOIN times b
        ON a.seconds = b.seconds AND a.tag_lo = b.tag_lo AND a.tag_hi = b.tag_hi AND a.round_no = b.round_no
        AND a.played_at + to_seconds(a.seconds) < b.played_at
),
kept_times AS (
    SELECT seconds, tag_lo, tag_hi, round_no, min(played_at) AS played_at FROM times GROUP BY ALL
    UNION ALL
    SELECT seconds, tag_lo, tag_hi, round_no, next_at
    FROM kept_times JOIN hops USING (seconds, tag_lo, tag_hi, round_no, played_at)
),
clean AS (
    SELECT * FROM candidates JOIN kept_times USING (seconds, tag_lo, tag_hi, round_no, played_at)
    QUALIFY row_number() OVER (PARTITION BY seconds, tag_lo, tag_hi, round_no, played_at ORDER BY raw, line_id) = 1
)
