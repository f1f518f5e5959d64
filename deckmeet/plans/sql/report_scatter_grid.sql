-- uses: report_points
SELECT report_id, floor(log2(1 + prediction))::INT AS prediction_bin, floor(log2(1 + count))::INT AS count_bin,
    count(*) AS points, count(*) FILTER (count > prediction) AS above_diagonal,
    avg(prediction) AS mean_prediction, avg(count) AS mean_count
FROM report_points WHERE is_point GROUP BY ALL
