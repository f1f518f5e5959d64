-- uses: screened
SELECT line_id, is_json, date_text IS NOT NULL AS has_date, played_at, round_no, winner, player_count,
    utag0, deck0, utag1, deck1
FROM screened
