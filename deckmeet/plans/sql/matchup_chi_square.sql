-- uses: deck_classes
SELECT game_mode, sum(observed)::BIGINT AS matches, count(DISTINCT source) AS classes,
    sum(pow(observed - expected, 2) / expected) AS chi_square, count(*) FILTER (source < target) AS degrees_of_freedom
FROM class_pairs GROUP BY game_mode
