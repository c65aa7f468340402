-- uses: player_week, splits, position_means
WITH history AS (
    SELECT player_id, season, week,
           list(fantasy_points) OVER (
               PARTITION BY player_id ORDER BY season, week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM player_week
),
forecasts AS (
    SELECT window_games, position,
           coalesce(list_avg(list_reverse(earlier)[1:window_games]), prior_season_avg_points, position_mean)
               - fantasy_points AS miss
    FROM (SELECT *, unnest(range(1, 11)) AS window_games FROM splits WHERE split = 'val')
    JOIN history USING (player_id, season, week)
    LEFT JOIN position_means USING (position)
),
errors AS (
    SELECT window_games, position, count(*) AS n, avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse
    FROM forecasts WHERE miss IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY position ORDER BY round(mae, 6), window_games) = 1 AS is_best FROM errors
