-- uses: archive_matches, deck_graph
SELECT deck, seats, wins, win_rate, rate_low, rate_high,
    row_number() OVER (ORDER BY round(rate_low, 9) DESC, deck) AS position
FROM (
    SELECT *, wins / seats AS win_rate, pow(1.96, 2) / seats AS pull,
        sqrt(pull * win_rate * (1 - win_rate) + pull * pull / 4) AS margin,
        if(wins = 0, 0, (win_rate + pull / 2 - margin) / (1 + pull)) AS rate_low,
        (win_rate + pull / 2 + margin) / (1 + pull) AS rate_high
    FROM decks WHERE seats >= 10
)
