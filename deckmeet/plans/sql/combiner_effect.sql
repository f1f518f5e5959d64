-- uses: logged_jobs
SELECT dataset, min_size, count(*) FILTER (combiner = 'ON') AS runs_on, count(*) FILTER (combiner = 'OFF') AS runs_off,
    avg(shuffle_bytes) FILTER (combiner = 'ON') / avg(shuffle_bytes) FILTER (combiner = 'OFF') AS bytes_ratio,
    avg(cpu_ms) FILTER (combiner = 'ON') / avg(cpu_ms) FILTER (combiner = 'OFF') AS cpu_ratio
FROM updated_metrics
WHERE job_name ILIKE '%Nodes & Edges%' AND dataset IS NOT NULL AND min_size IS NOT NULL
    AND shuffle_bytes > 0 AND cpu_ms > 0
GROUP BY ALL HAVING runs_on > 0 AND runs_off > 0
