-- uses: all_candidates, clean, buckets
SELECT coalesce(m.played_at, a.played_at)::DATE AS day, count(*) FILTER (m.raw = a.raw) AS in_both,
    count(*) FILTER (a.raw IS NULL) AS main_only, count(*) FILTER (m.raw IS NULL) AS alternative_only
FROM clean m FULL JOIN (SELECT DISTINCT raw, played_at FROM survivors) a ON m.raw = a.raw
GROUP BY day
