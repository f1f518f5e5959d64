-- uses: accepted
SELECT within_minutes, count(line_id) AS lines, count(line_id) / nullif((SELECT count(*) FROM accepted), 0) AS share
FROM unnest([1, 5, 15, 60, 360, 1440, 4320, 10080]) AS limits(within_minutes)
LEFT JOIN accepted ON received_at <= played_at + to_minutes(within_minutes)
GROUP BY within_minutes
