-- uses: weekly_ranks
SELECT w.week, w.position::INT AS position, w.deck, w.seats, w.share,
    p.position AS previous_position, coalesce(p.share, 0) AS previous_share
FROM weekly_ranks w LEFT JOIN weekly_ranks p ON p.deck = w.deck AND p.week = w.week - 7
WHERE w.position <= 20
