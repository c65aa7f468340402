-- uses: player_week, loaded_lines
SELECT player_id, season, week, p.position, line.opponent AS defense, p.fantasy_points
FROM player_week p JOIN loaded_lines USING (player_id, season, week)
WHERE p.position IN ('QB', 'RB', 'WR', 'TE') AND p.fantasy_points IS NOT NULL AND line.opponent IS NOT NULL
