-- uses: card_sets
SELECT array_to_string(rest, '') AS antecedent, card AS consequent, e.seats, e.seats / a.seats AS confidence,
    confidence / (c.seats / total) AS lift
FROM extensions e JOIN card_sets a ON a.cards = rest JOIN card_sets c ON c.cards = [card],
    (SELECT count(*) AS total FROM sides)
WHERE len(rest) <= 3 AND e.seats >= 10 AND 100 * e.seats >= total AND confidence >= 0.5
