-- uses: variants
SELECT card_a, card_b, count(*) AS cores, sum(w) AS weight,
    weighted_avg(own_rate, w) AS rate_a, weighted_avg(other_rate, w) AS rate_b
FROM (
    SELECT a.card AS card_a, b.card AS card_b, a.rate AS own_rate, b.rate AS other_rate,
        a.seats * b.seats / (a.seats + b.seats) AS w
    FROM variants a JOIN variants b ON a.core = b.core AND a.card < b.card
)
GROUP BY ALL
