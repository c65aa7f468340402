-- uses: loaded_lines, players
SELECT l.* EXCLUDE (line, fantasy_points), name, position, team, bye_week, fantasy_points
FROM loaded_lines l JOIN players USING (player_id, season)
WHERE name IS NOT NULL
