-- Each card's appearances per day, and the matches on either side of each day's start.
-- uses: archive_matches
card_days AS (
    SELECT played_at::DATE AS played_on, card, count(*) AS appearances
    FROM (SELECT played_at, unnest(regexp_extract_all(deck0 || deck1, '(?s)..')) AS card FROM matches)
    GROUP BY ALL
),
splits AS (
    SELECT day, count(*) FILTER (played_at < day) AS matches_before, count(*) FILTER (played_at >= day) AS matches_after
    FROM (SELECT DISTINCT played_at::DATE AS day FROM matches), matches
    GROUP BY day
)
