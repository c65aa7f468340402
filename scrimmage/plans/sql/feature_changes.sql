-- uses: feature_versions
WITH versions AS (
    SELECT *, [fantasy_points, trailing_3g_avg, trailing_5g_avg, season_to_date_avg, prior_season_total_points,
               prior_season_games_played, prior_season_avg_points] AS figures
    FROM feature_versions
)
SELECT player_id, season, week,
       CASE WHEN a.figures IS NULL THEN 'insert' WHEN b.figures IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       b.fantasy_points, b.trailing_3g_avg, b.trailing_5g_avg, b.season_to_date_avg,
       b.prior_season_total_points, b.prior_season_games_played, b.prior_season_avg_points
FROM (SELECT * FROM versions WHERE NOT corrected) a
FULL JOIN (SELECT * FROM versions WHERE corrected) b USING (player_id, season, week)
WHERE a.figures IS NULL OR b.figures IS NULL
   OR list_bool_or([abs(a.figures[i] - b.figures[i]) > 0.000001 OR (a.figures[i] IS NULL) <> (b.figures[i] IS NULL)
                    FOR i IN range(1, 8)])
