-- uses: all_candidates, clean
SELECT line_id, tag_lo, tag_hi, round_no, played_at FROM clean
