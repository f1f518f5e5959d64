-- uses: accepted
SELECT line_id, raw FROM accepted WHERE has_distinct_cards
