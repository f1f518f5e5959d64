-- uses: buckets
SELECT line_id, tag_lo, tag_hi, round_no, grid, bucket FROM buckets
