-- uses: loaded_lines
SELECT * EXCLUDE (line, fantasy_points) FROM loaded_lines
