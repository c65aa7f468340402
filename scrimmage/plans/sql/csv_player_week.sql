-- uses: csv_players, csv_weekly_stats
SELECT w.* EXCLUDE (file_id), name, position, team, bye_week,
       0.04 * pass_yds + 4 * pass_td - 2 * pass_int + 0.1 * rush_yds + 6 * rush_td + receptions + 0.1 * rec_yds
           + 6 * rec_td + 6 * special_teams_td - 2 * fumbles_lost + 2 * two_pt_conversions AS fantasy_points
FROM (SELECT * FROM csv_weekly_stats QUALIFY count(*) OVER (PARTITION BY player_id, season, week) = 1) w
JOIN (SELECT * FROM csv_players QUALIFY count(*) OVER (PARTITION BY player_id, season) = 1) USING (player_id, season)
WHERE name IS NOT NULL
