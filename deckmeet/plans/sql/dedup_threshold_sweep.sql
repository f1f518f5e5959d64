-- uses: swept_candidates, clean
SELECT seconds, count(line_id) AS kept, (SELECT count(*) FROM accepted) - count(line_id) AS dropped
FROM thresholds LEFT JOIN clean USING (seconds)
GROUP BY seconds
