-- uses: features
SELECT season, position,
       unnest(['trailing_3g_avg', 'trailing_5g_avg', 'season_to_date_avg',
               'prior_season_total_points', 'prior_season_games_played', 'prior_season_avg_points']) AS feature,
       unnest([trailing_3g_avg, trailing_5g_avg, season_to_date_avg,
               prior_season_total_points, prior_season_games_played, prior_season_avg_points]) AS value
FROM features
