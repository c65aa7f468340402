-- The games of each league's drafted players, scored with that league's weights.
-- uses: league_settings, player_week
SELECT league_id, season, player_id, week, fantasy_points,
       pass_yds * coalesce(rule['scoring.pass_yds'], 0) + pass_td * coalesce(rule['scoring.pass_td'], 0)
       + pass_int * coalesce(rule['scoring.pass_int'], 0)
       + rush_yds * coalesce(rule['scoring.rush_yds'], 0) + rush_td * coalesce(rule['scoring.rush_td'], 0)
       + receptions * coalesce(rule['scoring.receptions'], 0)
       + rec_yds * coalesce(rule['scoring.rec_yds'], 0) + rec_td * coalesce(rule['scoring.rec_td'], 0)
       + special_teams_td * coalesce(rule['scoring.special_teams_td'], 0)
       + fumbles_lost * coalesce(rule['scoring.fumbles_lost'], 0)
       + two_pt_conversions * coalesce(rule['scoring.two_pt_conversions'], 0) AS league_points
FROM (SELECT DISTINCT league_id, season, player_id FROM draft_picks)
JOIN league_settings USING (league_id, season)
JOIN player_week USING (player_id, season)
WHERE week BETWEEN 1 AND rule['league.reg_season_weeks']
