-- uses: features
WITH recent AS (
    SELECT *, lag(fantasy_points) OVER (PARTITION BY player_id ORDER BY season, week) AS previous_game_points
    FROM features
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY season DESC, week DESC) <= 12
)
SELECT player_id, season, week, row_number() OVER (PARTITION BY player_id ORDER BY season, week) AS game_no,
       name, fantasy_points, previous_game_points, trailing_3g_avg, trailing_5g_avg
FROM recent
