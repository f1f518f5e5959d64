-- Every deck's position and share in every week.
-- uses: archive_matches, deck_graph
weekly_ranks AS (
    SELECT *, row_number() OVER (PARTITION BY week ORDER BY seats DESC, deck) AS position,
        seats / sum(seats) OVER (PARTITION BY week) AS share
    FROM (SELECT week, deck, count(*) AS seats FROM sides GROUP BY ALL)
)
