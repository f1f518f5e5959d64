-- uses: report_points
SELECT if(min(prediction) < max(prediction), regr_slope(count, prediction), NULL) AS slope,
    if(min(prediction) < max(prediction), regr_intercept(count, prediction), NULL) AS intercept,
    max(greatest(count, prediction)) AS max_value
FROM report_points
