-- uses: players, player_week, kicker_points, dst_points
WITH parts AS (
    SELECT player_id, season, week, fantasy_points AS part FROM player_week
    UNION ALL
    SELECT * FROM kicker_points
)
SELECT player_id, season, week, position, CASE WHEN count(part) = count(*) THEN round(sum(part), 6) END AS points
FROM parts JOIN players USING (player_id, season)
WHERE name IS NOT NULL AND position IN ('QB', 'RB', 'WR', 'TE', 'K') AND NOT starts_with(player_id, 'DST-')
GROUP BY ALL
UNION ALL
SELECT 'DST-' || team, season, week, 'DST', round(d.dst_points, 6) FROM dst_points d
