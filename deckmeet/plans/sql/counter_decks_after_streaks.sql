-- uses: histories
SELECT streak, count(*) AS seats, count(*) FILTER (won) AS wins,
    avg((all_won - own_won) / nullif(all_seats - own_seats, 0)) AS mean_threat
FROM (
    SELECT match_id, deck, rival, won,
        greatest(-5, least(5, lag(run, 1, 0) OVER (PARTITION BY utag ORDER BY turn)))::INT AS streak
    FROM histories
)
JOIN (SELECT s.rival AS deck, s.deck AS rival, count(*) AS all_seats, count(*) FILTER (won) AS all_won
    FROM sides s GROUP BY ALL) USING (deck, rival)
JOIN (SELECT match_id, s.rival AS deck, count(*) AS own_seats, count(*) FILTER (won) AS own_won
    FROM sides s GROUP BY ALL) USING (match_id, deck)
GROUP BY streak
