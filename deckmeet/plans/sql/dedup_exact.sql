SELECT DISTINCT raw FROM match_lines
