-- uses: kicker_points, players
WITH games AS (
    SELECT player_id, season, week, k.kicker_points AS actual
    FROM kicker_points k JOIN players USING (player_id, season)
    WHERE position = 'K'
)
SELECT *, coalesce(
    avg(actual) OVER (PARTITION BY player_id ORDER BY season, week ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    avg(actual) FILTER (season = 2023) OVER (PARTITION BY player_id),
    avg(actual) FILTER (season BETWEEN 2019 AND 2022) OVER ()) AS baseline
FROM games
QUALIFY season = 2024 AND actual IS NOT NULL
