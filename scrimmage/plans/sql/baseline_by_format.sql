-- uses: format_games
WITH form AS (
    SELECT *, avg(points) OVER (PARTITION BY scoring_format, player_id ORDER BY season, week
                                ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS recent
    FROM format_games
),
last_year AS (
    SELECT scoring_format, player_id, avg(points) AS prior FROM format_games WHERE season = 2023 GROUP BY ALL
),
fallback AS (
    SELECT scoring_format, position, avg(points) AS position_mean
    FROM format_games WHERE season BETWEEN 2019 AND 2022 GROUP BY ALL
),
forecasts AS (
    SELECT scoring_format, position, coalesce(recent, prior, position_mean) - points AS miss
    FROM form LEFT JOIN last_year USING (scoring_format, player_id) LEFT JOIN fallback USING (scoring_format, position)
    WHERE season = 2024 AND position IN ('QB', 'RB', 'WR', 'TE')
)
SELECT scoring_format, position, count(*) AS n, avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse
FROM forecasts WHERE miss IS NOT NULL GROUP BY ALL
