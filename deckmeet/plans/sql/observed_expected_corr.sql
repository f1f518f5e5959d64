-- uses: report_points
SELECT count(count) AS points,
    if(min(count) < max(count) AND min(prediction) < max(prediction), corr(count, prediction), NULL) AS correlation
FROM report_points
