-- uses: splits, position_means
SELECT player_id, season, week, split, position, fantasy_points AS actual,
       coalesce(trailing_3g_avg, prior_season_avg_points, position_mean) AS projected,
       CASE WHEN trailing_3g_avg IS NOT NULL THEN 'trailing'
            WHEN prior_season_avg_points IS NOT NULL THEN 'prior_season'
            WHEN position_mean IS NOT NULL THEN 'position'
            ELSE 'none' END AS tier
FROM splits LEFT JOIN position_means USING (position)
WHERE split <> 'train'
