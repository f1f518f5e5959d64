-- uses: compared_runs
SELECT keyword, dataset, CASE
        WHEN regexp_full_match(label, '\d+') THEN try_cast(label AS BIGINT)
        WHEN regexp_full_match(label, '\d+(\.\d+)?[km]')
            THEN floor(label[:-2]::DECIMAL(28, 12) * if(label[-1] = 'k', 1000, 1000000))::BIGINT END AS dataset_rows,
    avg(total_ms) FILTER (combiner = 'OFF') AS off_ms, avg(total_ms) FILTER (combiner = 'ON') AS on_ms
FROM (SELECT *, lower(trim(dataset)) AS label FROM compared_runs WHERE dataset IS NOT NULL)
GROUP BY ALL
