-- uses: all_candidates, clean, duels
SELECT played_at::DATE AS day, count(*) FILTER (outcome = 'archived') AS archived,
    count(*) FILTER (outcome = 'added') AS added, count(*) FILTER (outcome = 'skipped') AS skipped,
    count(*) FILTER (outcome != 'skipped') AS total
FROM (
    SELECT played_at, 'archived' AS outcome FROM match_archive
    UNION ALL
    SELECT played_at, if(EXISTS (
        SELECT 1 FROM duels d
        WHERE least(coalesce(d.utag0, 'null'), coalesce(d.utag1, 'null')) = c.tag_lo
            AND greatest(coalesce(d.utag0, 'null'), coalesce(d.utag1, 'null')) = c.tag_hi
            AND d.round_no = c.round_no AND abs(epoch_us(d.played_at) - epoch_us(c.played_at)) <= 3000000
    ), 'skipped', 'added')
    FROM clean c
)
GROUP BY day
