-- uses: lineage
SELECT reporter, count(*) AS lines, count(*) FILTER (reason != 'VALID') AS rejected,
    count(*) FILTER (line_id IN (SELECT line_id FROM clean)) AS kept, count(*) FILTER (relation = 'copy') AS copies,
    count(*) FILTER (relation = 'agrees') AS agreeing, count(*) FILTER (relation = 'conflicts') AS conflicting
FROM screened LEFT JOIN lineage USING (line_id)
GROUP BY reporter
