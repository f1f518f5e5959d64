-- Every accepted line once for each threshold of the sweep.
-- uses: accepted
thresholds AS (SELECT unnest([0, 1, 2, 3, 5, 10, 300]) AS seconds),
candidates AS (SELECT * FROM accepted, thresholds)
