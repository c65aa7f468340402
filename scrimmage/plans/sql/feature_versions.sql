-- The features before and after corrections.
-- uses: player_week, corrected_player_week
WITH games AS (
    SELECT false AS corrected, * FROM player_week
    UNION ALL
    SELECT true, * EXCLUDE (correction_id) FROM corrected_player_week
),
last_year AS (
    SELECT corrected, player_id, season + 1 AS season, coalesce(sum(fantasy_points), 0) AS prior_season_total_points,
           count(fantasy_points) AS prior_season_games_played, avg(fantasy_points) AS prior_season_avg_points
    FROM games GROUP BY ALL
)
SELECT g.*,
       avg(fantasy_points) OVER (career ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS trailing_3g_avg,
       avg(fantasy_points) OVER (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS trailing_5g_avg,
       avg(fantasy_points) OVER (this_year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS season_to_date_avg,
       prior_season_total_points, prior_season_games_played, prior_season_avg_points
FROM games g LEFT JOIN last_year USING (corrected, player_id, season)
WINDOW career AS (PARTITION BY corrected, player_id ORDER BY season, week),
       this_year AS (PARTITION BY corrected, player_id, season ORDER BY week)
