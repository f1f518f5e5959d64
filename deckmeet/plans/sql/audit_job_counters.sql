-- uses: logged_jobs
SELECT * FROM (
    SELECT log_file, job_no, job_name, unnest([
        if(map_input + map_output + combine_output + shuffle_bytes + cpu_ms + total_ms = 0, 'NO_COUNTERS', NULL),
        if(map_input > 0 AND map_output = 0, 'NO_OUTPUT', NULL),
        if(combine_output > map_output, 'COMBINED_AGAIN', NULL),
        if(named_combiner != combiner OR named_size != min_size, 'WRONG_SETTINGS', NULL),
        if(map_output != map_input::HUGEINT * [13379, 13299, 12459, 9211, 4171, 923, 83, 3][named_size],
            'WRONG_FAN_OUT', NULL)
    ]) AS finding
    FROM logged_jobs LEFT JOIN (
        SELECT * FROM (VALUES ('ON'), ('OFF')) AS combiners(named_combiner), range(1, 9) AS sizes(named_size)
    ) ON job_name = printf('Nodes & Edges [Combiner=%s, MinSize=%d]', named_combiner, named_size)
)
WHERE finding IS NOT NULL
