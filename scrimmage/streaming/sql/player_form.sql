-- uses: player_week
WITH games AS (
    SELECT *, row_number() OVER newest_first AS games_ago,
           first(season) OVER newest_first AS last_season, first(week) OVER newest_first AS last_week
    FROM player_week
    WINDOW newest_first AS (PARTITION BY player_id ORDER BY season DESC, week DESC)
)
SELECT player_id, last_season, last_week,
       avg(fantasy_points) FILTER (games_ago <= 3) AS form_3g, avg(fantasy_points) FILTER (games_ago <= 5) AS form_5g,
       avg(fantasy_points) FILTER (season = last_season) AS season_avg,
       count(fantasy_points) FILTER (season = last_season) AS season_games
FROM games GROUP BY ALL
