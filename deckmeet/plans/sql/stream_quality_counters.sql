-- uses: screened
SELECT *, n / sum(n) OVER (PARTITION BY hour_start) AS share
FROM (SELECT date_trunc('hour', received_at) AS hour_start, reason, count(*) AS n FROM screened GROUP BY ALL)
