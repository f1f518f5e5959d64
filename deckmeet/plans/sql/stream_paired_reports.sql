-- uses: accepted
SELECT lo.line_id AS line_lo, hi.line_id AS line_hi, epoch_us(hi.played_at) - epoch_us(lo.played_at) AS gap_us,
    lo.deck0 = hi.deck1 AND lo.deck1 = hi.deck0 AS same_decks,
    (lo.winner = 0) = (hi.winner = 1) AND (lo.winner = 1) = (hi.winner = 0) AS same_result
FROM accepted lo JOIN accepted hi ON lo.utag0 = hi.utag1 AND lo.utag1 = hi.utag0 AND lo.round_no = hi.round_no
WHERE lo.utag0 < lo.utag1 AND abs(gap_us) <= 3000000
