sizes AS (SELECT 1 AS size)
