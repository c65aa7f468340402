-- uses: player_week
SELECT player_id, season, week, position, unnest(['full_ppr', 'half_ppr', 'standard']) AS scoring_format,
       fantasy_points - unnest([0, 0.5, 1]) * receptions AS points
FROM player_week
