-- uses: screened
SELECT line_id, raw FROM screened WHERE reason IN ('INVALID_DATE', 'VALID')
