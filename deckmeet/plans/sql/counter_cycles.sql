-- uses: records
SELECT deck, count(is_cycle) AS triangles, count(*) FILTER (is_cycle) AS cycles
FROM decks LEFT JOIN (
    SELECT a.deck, (a.wins > a.losses) = (b.wins > b.losses) AND (b.wins > b.losses) = (c.wins > c.losses) AS is_cycle
    FROM records a JOIN records b ON b.deck = a.rival JOIN records c ON c.deck = b.rival AND c.rival = a.deck
    WHERE b.deck < c.deck AND a.wins != a.losses AND b.wins != b.losses AND c.wins != c.losses
) USING (deck)
WHERE seats >= 10
GROUP BY deck
