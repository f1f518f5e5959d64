-- Each line with its JSON document, or null. DuckDB also takes trailing commas, NaN and Infinity.
json_lines AS (
    SELECT *, CASE WHEN json_valid(raw) AND NOT regexp_matches(
        regexp_replace(raw, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf') THEN raw END::JSON AS doc
    FROM match_lines
)
