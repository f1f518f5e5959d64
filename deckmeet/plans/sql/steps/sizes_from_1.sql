sizes AS (SELECT range::INT AS size FROM range(1, 9))
