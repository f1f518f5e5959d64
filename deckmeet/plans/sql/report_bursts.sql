-- uses: all_candidates, clean
SELECT tag_lo, tag_hi, round_no, min(played_at) AS started_at, max(played_at) AS ended_at, count(*) AS lines,
    count(DISTINCT raw) AS distinct_lines, count(*) FILTER (line_id IN (SELECT line_id FROM clean)) AS kept
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY tag_lo, tag_hi, round_no ORDER BY played_at) AS burst
    FROM (
        SELECT *, played_at > lag(played_at) OVER (PARTITION BY tag_lo, tag_hi, round_no ORDER BY played_at)
            + INTERVAL 3 SECONDS AS opens
        FROM accepted
    )
)
GROUP BY tag_lo, tag_hi, round_no, burst
HAVING ended_at > started_at + INTERVAL 3 SECONDS
