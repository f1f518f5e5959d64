-- The clean matches of the feed as `matches`.
-- uses: all_candidates, clean
matches AS (SELECT line_id AS match_id, winner, deck0, deck1 FROM clean)
