-- The lines that the alternative cleaner accepts, in their buckets, and the survivor of each bucket.
-- uses: screened
buckets AS (
    SELECT line_id, raw, played_at, tag_lo, tag_hi, round_no, grid,
        (epoch_ms(date_trunc('millisecond', played_at)) - 2500 * grid) // 5000 AS bucket
    FROM screened, (VALUES (0), (1)) AS grids(grid)
    WHERE played_at IS NOT NULL AND round_no IS NOT NULL AND utag0 IS NOT NULL AND utag1 IS NOT NULL
        AND length(deck0) IN (16, 17) AND length(deck1) IN (16, 17)
),
survivors AS (
    SELECT tag_lo, tag_hi, round_no, grid, bucket, arg_min(played_at, raw) AS played_at, min(raw) AS raw
    FROM buckets GROUP BY ALL HAVING count(DISTINCT raw) >= 2
)
