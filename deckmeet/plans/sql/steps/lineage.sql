-- Each dropped line with the last kept line before it.
-- uses: all_candidates, clean
lineage AS (
    SELECT a.line_id, k.line_id AS kept_line_id, epoch_us(a.played_at) - epoch_us(k.played_at) AS gap_us, CASE
        WHEN a.raw = k.raw THEN 'copy'
        WHEN list_sort([(a.utag0, a.deck0, a.winner = 0), (a.utag1, a.deck1, a.winner = 1)])
            = list_sort([(k.utag0, k.deck0, k.winner = 0), (k.utag1, k.deck1, k.winner = 1)]) THEN 'agrees'
        ELSE 'conflicts' END AS relation
    FROM accepted a ASOF JOIN clean k
        ON a.tag_lo = k.tag_lo AND a.tag_hi = k.tag_hi AND a.round_no = k.round_no AND a.played_at >= k.played_at
    WHERE a.line_id != k.line_id
)
