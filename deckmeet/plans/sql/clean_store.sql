-- uses: all_candidates, clean
SELECT tag_lo, tag_hi, round_no, played_at, deck0, deck1, winner FROM clean
