-- uses: line_versions, players
SELECT l.* EXCLUDE (line, fantasy_points), name, position, team, bye_week, fantasy_points,
       line.correction_id AS correction_id
FROM line_versions l JOIN players USING (player_id, season)
WHERE name IS NOT NULL AND line.is_current AND NOT line.voided AND line.position IN ('QB', 'RB', 'WR', 'TE', 'K')
