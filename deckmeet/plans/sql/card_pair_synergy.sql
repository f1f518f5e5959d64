-- uses: card_sets
SELECT p.cards[1] AS card_a, p.cards[2] AS card_b, p.seats, p.wins,
    p.seats * (SELECT count(*) FROM sides) / (a.seats * b.seats) AS lift,
    (p.wins / p.seats) / nullif((a.wins / a.seats + b.wins / b.seats) / 2, 0) AS synergy
FROM card_sets p JOIN card_sets a ON a.cards = p.cards[1:1] JOIN card_sets b ON b.cards = p.cards[2:2]
WHERE len(p.cards) = 2 AND p.seats >= 10
