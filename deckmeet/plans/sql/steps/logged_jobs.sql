-- The runs and jobs in the logs, and the summary after they are merged into it.
runs AS (
    SELECT file_name AS log_file, if(len(p) >= 3, p[2], 'Unknown') AS dataset,
        coalesce(if(regexp_full_match(p[3], '\s*[+-]?\d+\s*'), try_cast(p[3] AS INT), 0), 0) AS min_size,
        if(contains(lower(p[4]), 'nocombine'), 'OFF', 'ON') AS combiner,
        string_split(log_text, '>>> Starting Job:')[2:] AS sections
    FROM (SELECT *, string_split(replace(file_name, '.log', ''), '_') AS p FROM job_logs)
    WHERE ends_with(file_name, '.log')
),
logged_jobs AS (
    SELECT log_file, job_no::INT AS job_no, dataset, min_size, combiner,
        regexp_replace(regexp_extract(section, '\S[^\r\n]*'), '\s+$', '') AS job_name,
        try_cast('0' || regexp_extract(section, 'Map input records=(\d+)', 1) AS BIGINT) AS map_input,
        try_cast('0' || regexp_extract(section, 'Map output records=(\d+)', 1) AS BIGINT) AS map_output,
        try_cast('0' || regexp_extract(section, 'Combine output records=(\d+)', 1) AS BIGINT) AS combine_output,
        try_cast('0' || regexp_extract(section, 'Reduce shuffle bytes=(\d+)', 1) AS BIGINT) AS shuffle_bytes,
        try_cast('0' || regexp_extract(section, 'CPU time spent \(ms\)=(\d+)', 1) AS BIGINT) AS cpu_ms,
        try_cast(
            '0' || regexp_extract(section, 'Total time spent by all maps in occupied slots \(ms\)=(\d+)', 1) AS BIGINT
        ) AS total_ms
    FROM (SELECT *, unnest(sections) AS section, generate_subscripts(sections, 1) AS job_no FROM runs)
),
updated_metrics AS (
    SELECT * EXCLUDE (job_no) FROM logged_jobs
    UNION ALL
    SELECT * FROM job_metrics WHERE log_file NOT IN (SELECT log_file FROM logged_jobs)
)
