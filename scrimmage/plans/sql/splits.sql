-- uses: features
SELECT player_id, season, week, CASE season WHEN 2024 THEN 'test' WHEN 2023 THEN 'val' ELSE 'train' END AS split,
       trailing_3g_avg, trailing_5g_avg, season_to_date_avg,
       prior_season_total_points, prior_season_games_played, prior_season_avg_points, position, team, fantasy_points
FROM features
WHERE position IN ('QB', 'RB', 'WR', 'TE') AND season BETWEEN 2019 AND 2024 AND fantasy_points IS NOT NULL
