SELECT map_input, avg(total_ms) FILTER (log_file ILIKE '%mask%') AS mask_ms,
    avg(total_ms) FILTER (log_file NOT ILIKE '%mask%') AS recursive_ms
FROM job_metrics
WHERE contains(job_name, 'Nodes & Edges') AND min_size = 6 AND combiner = 'ON' AND map_input IS NOT NULL
    AND (log_file ILIKE '%mask%' OR log_file ILIKE '%recurcif%')
GROUP BY map_input
