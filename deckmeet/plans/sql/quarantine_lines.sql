-- uses: screened
SELECT line_id, reason, raw FROM screened WHERE reason != 'VALID'
