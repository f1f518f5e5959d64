-- uses: card_days
SELECT day, matches_before, matches_after, sum(
        pow(before - total * share, 2) / (total * share)
        + pow(total - before - total * (1 - share), 2) / (total * (1 - share))
    ) AS chi_square,
    (row_number() OVER (ORDER BY round(chi_square, 6) DESC, day))::INT AS position
FROM (
    SELECT day, matches_before, matches_after, matches_before / (matches_before + matches_after) AS share,
        sum(if(played_on < day, appearances, 0)) AS before, sum(appearances) AS total
    FROM splits, card_days
    WHERE matches_before > 0
    GROUP BY day, matches_before, matches_after, card
)
GROUP BY day, matches_before, matches_after
