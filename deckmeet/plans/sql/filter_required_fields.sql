-- uses: screened
SELECT line_id, raw FROM screened WHERE reason NOT IN ('INVALID_JSON', 'INVALID_FIELDS')
