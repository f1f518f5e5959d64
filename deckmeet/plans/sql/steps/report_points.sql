-- Each stored report line with its count and prediction, both null unless the line is a point.
report_points AS (
    SELECT report_id, regexp_full_match(f[3], '\d+') AND regexp_full_match(f[7], '\d+(\.\d+)?') AS is_point,
        if(is_point, try_cast(f[3] AS DOUBLE), NULL) AS count,
        if(is_point, try_cast(f[7] AS DOUBLE), NULL) AS prediction
    FROM (SELECT report_id, string_split(raw, ';') AS f FROM report_lines)
)
