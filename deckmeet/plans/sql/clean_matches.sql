-- uses: all_candidates, clean
SELECT tag_lo, tag_hi, round_no, played_at, raw FROM clean
