-- uses: weekly_seats
SELECT week, game_mode, sum(meetings)::BIGINT AS matches, count(y) AS pairs,
    if(min(y) < max(y) AND min(x) < max(x), corr(y, x), NULL) AS correlation,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS slope
FROM (
    SELECT *, if(is_point, meetings, NULL) AS y, if(is_point, prediction, NULL) AS x
    FROM (
        SELECT a.week, a.game_mode, least(a.deck, b.deck), greatest(a.deck, b.deck), count(*) AS meetings,
            least(a.seats, b.seats) >= 10 AS is_point,
            ((200 * a.seats * b.seats + a.total) // (2 * a.total)) / 100 AS prediction
        FROM weekly_seats a JOIN weekly_seats b USING (match_id) WHERE a.seat = 0 AND b.seat = 1
        GROUP BY ALL
    )
)
GROUP BY ALL
