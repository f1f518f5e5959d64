-- The archive's and the feed's matches as two seasons, and the excess in each of all pairs of decks popular in both.
-- uses: archive_matches, all_candidates, clean
seasons AS (
    SELECT 'old' AS season, game_mode, deck0, deck1 FROM matches
    UNION ALL
    SELECT 'new', if(json_type(raw, '$.mode') = 'VARCHAR', raw ->> '$.mode', 'unknown'), deck0, deck1
    FROM clean c
    WHERE NOT EXISTS (
        SELECT 1 FROM duels d
        WHERE least(coalesce(d.utag0, 'null'), coalesce(d.utag1, 'null')) = c.tag_lo
            AND greatest(coalesce(d.utag0, 'null'), coalesce(d.utag1, 'null')) = c.tag_hi
            AND d.round_no = c.round_no AND abs(epoch_us(d.played_at) - epoch_us(c.played_at)) <= 3000000
    )
),
season_decks AS (
    SELECT * FROM (
        SELECT season, game_mode, deck, count(*) AS seats, sum(count(*)) OVER (PARTITION BY season, game_mode) AS total
        FROM (SELECT season, game_mode, unnest([deck0, deck1]) AS deck FROM seasons)
        GROUP BY season, game_mode, deck
    )
    WHERE seats >= 10
    QUALIFY count(*) OVER (PARTITION BY game_mode, deck) = 2
),
season_meetings AS (
    SELECT season, game_mode, least(deck0, deck1) AS source, greatest(deck0, deck1) AS target, count(*) AS meetings
    FROM seasons GROUP BY ALL
),
season_excess AS (
    SELECT game_mode, source, target,
        max((coalesce(meetings, 0) - expected) / sqrt(expected)) FILTER (season = 'old') AS old_excess,
        max((coalesce(meetings, 0) - expected) / sqrt(expected)) FILTER (season = 'new') AS new_excess
    FROM (
        SELECT season, game_mode, a.deck AS source, b.deck AS target,
            a.seats * b.seats / a.total / if(a.deck = b.deck, 2, 1) AS expected
        FROM season_decks a JOIN season_decks b USING (season, game_mode)
        WHERE a.deck <= b.deck
    ) LEFT JOIN season_meetings USING (season, game_mode, source, target)
    GROUP BY ALL
)
