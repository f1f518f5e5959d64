-- Summary rows at minimum size 8, once per job keyword that they match.
compared_runs AS (
    SELECT * FROM job_metrics, (VALUES ('Data Cleaning'), ('Nodes & Edges')) AS keywords(keyword)
    WHERE contains(lower(job_name), lower(keyword)) AND min_size = 8 AND combiner IN ('ON', 'OFF')
)
