-- uses: players, player_week, position_means
WITH coming AS (SELECT season, week + 1 AS week FROM player_week ORDER BY season DESC, week DESC LIMIT 1),
playing AS (
    SELECT player_id, season, week, position, team, if(team = home_team, away_team, home_team) AS opponent
    FROM players JOIN coming USING (season) JOIN raw_schedules USING (season, week)
    WHERE position IN ('QB', 'RB', 'WR', 'TE') AND team IN (home_team, away_team)
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY game_id) = 1
),
history AS (
    SELECT player_id, season AS played_in, fantasy_points AS points,
           row_number() OVER (PARTITION BY player_id ORDER BY season DESC, week DESC) AS games_ago
    FROM player_week
),
form AS (
    SELECT p.*,
           avg(points) FILTER (games_ago <= 3) AS trailing_3g_avg,
           avg(points) FILTER (games_ago <= 5) AS trailing_5g_avg,
           avg(points) FILTER (played_in = season) AS season_to_date_avg,
           sum(coalesce(points, 0)) FILTER (played_in = season - 1) AS prior_season_total_points,
           (sum((points IS NOT NULL)::INT) FILTER (played_in = season - 1))::BIGINT AS prior_season_games_played,
           avg(points) FILTER (played_in = season - 1) AS prior_season_avg_points
    FROM playing p LEFT JOIN history USING (player_id)
    GROUP BY ALL
)
SELECT form.*, coalesce(trailing_3g_avg, prior_season_avg_points, position_mean) AS projected
FROM form LEFT JOIN position_means USING (position)
