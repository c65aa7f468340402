WITH played AS (
    SELECT season, week, home_team AS team FROM raw_schedules WHERE game_type = 'REG'
    UNION
    SELECT season, week, away_team FROM raw_schedules WHERE game_type = 'REG'
)
SELECT season, team, week AS bye_week
FROM (SELECT DISTINCT season, team FROM played)
JOIN (SELECT DISTINCT season, week FROM played) USING (season)
WHERE NOT (season = 2022 AND week = 17 AND team IN ('BUF', 'CIN'))
EXCEPT
SELECT season, team, week FROM played
