-- uses: player_week, loaded_lines
SELECT season, line.position AS line_position, p.position AS roster_position, count(*) AS games,
       count(DISTINCT player_id) AS players, coalesce(sum(p.fantasy_points), 0) AS total_points,
       coalesce(p.position IN ('QB', 'RB', 'WR', 'TE'), false) AS modeled
FROM player_week p JOIN loaded_lines USING (player_id, season, week)
WHERE line.position IS DISTINCT FROM p.position
GROUP BY ALL
