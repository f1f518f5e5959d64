-- uses: screened
SELECT reason, count(raw) AS n, count(DISTINCT raw) AS distinct_lines
FROM unnest(['INVALID_JSON', 'INVALID_FIELDS', 'INVALID_DECK_SIZE', 'INVALID_DATE', 'VALID']) AS reasons(reason)
LEFT JOIN screened USING (reason)
GROUP BY reason
