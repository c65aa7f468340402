-- uses: features
SELECT player_id, season, week, row_number() OVER (PARTITION BY player_id, season ORDER BY week) AS game_no,
       name, fantasy_points, season_to_date_avg, prior_season_total_points, prior_season_avg_points
FROM features QUALIFY game_no <= 5
