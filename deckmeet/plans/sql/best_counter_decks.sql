-- uses: records
SELECT deck, (row_number() OVER (PARTITION BY deck ORDER BY score DESC, meetings DESC, rival))::INT AS position,
    rival AS counter, meetings, losses AS counter_wins, score
FROM (SELECT *, (losses + 1) / (meetings + 2) AS score FROM records WHERE meetings >= 3 AND losses > wins)
QUALIFY position <= 3
