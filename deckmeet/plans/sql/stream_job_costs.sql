-- uses: logged_jobs
SELECT dataset, min_size, combiner, job_name, count(*) AS jobs, count(*) FILTER (cpu_ms = 0) AS without_cpu,
    sum(cpu_ms)::BIGINT AS cpu_ms, sum(shuffle_bytes)::BIGINT AS shuffle_bytes, max(total_ms) AS max_total_ms
FROM logged_jobs GROUP BY ALL
