-- uses: archive_matches, deck_graph
SELECT array_to_string([
        replace(replace(replace(replace(replace(
            f, '%', '%25'), ';', '%3B'), chr(10), '%0A'), chr(13), '%0D'), chr(65279), '%EF%BB%BF')
        FOR f IN fields
    ], ';') AS raw
FROM (
    SELECT [source, target] || [count, wins, count_source, count_target]::VARCHAR[] || [printf('%.2f', prediction)]
        AS fields
    FROM deck_report
)
