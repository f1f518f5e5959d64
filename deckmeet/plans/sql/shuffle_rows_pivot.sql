-- uses: compared_runs
SELECT keyword, map_input, avg(map_output) FILTER (combiner = 'OFF') AS off_rows,
    avg(if(combine_output > 0, combine_output, map_output)) FILTER (combiner = 'ON') AS on_rows
FROM compared_runs WHERE map_input IS NOT NULL GROUP BY ALL
