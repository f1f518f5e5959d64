-- uses: accepted
SELECT line_id, deck0, deck1 FROM accepted
