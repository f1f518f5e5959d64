-- uses: accepted
SELECT line_id, tag_lo, tag_hi, round_no FROM accepted
