-- Every accepted line, to be thinned at three seconds.
-- uses: accepted
candidates AS (SELECT *, 3 AS seconds FROM accepted)
