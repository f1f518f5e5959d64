-- uses: card_sets
SELECT array_to_string(cards, '') AS archetype, len(cards)::INT AS size, seats, wins
FROM card_sets s
WHERE seats >= 10 AND NOT EXISTS (SELECT 1 FROM extensions e WHERE e.rest = s.cards AND e.seats = s.seats)
