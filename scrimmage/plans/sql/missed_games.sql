-- uses: player_week
WITH seasons AS (SELECT DISTINCT player_id, season, team FROM player_week),
team_weeks AS (
    SELECT DISTINCT season, week, unnest([home_team, away_team]) AS team
    FROM raw_schedules s
    WHERE game_type = 'REG' AND week <= (SELECT max(week) FROM player_week WHERE season = s.season)
),
attendance AS (
    SELECT player_id, season, week, p.name IS NULL AS is_missed,
           count(p.name) OVER (PARTITION BY player_id, season ORDER BY week) AS played_so_far
    FROM seasons JOIN team_weeks USING (season, team) LEFT JOIN player_week p USING (player_id, season, week)
),
longest AS (
    SELECT player_id, season, count(*) AS games, min(week) AS absence_start
    FROM attendance WHERE is_missed GROUP BY player_id, season, played_so_far
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY games DESC, absence_start) = 1
)
SELECT player_id, season, count(week) AS team_games, count(*) FILTER (is_missed) AS missed,
       coalesce(games, 0) AS longest_absence, absence_start
FROM seasons LEFT JOIN attendance USING (player_id, season) LEFT JOIN longest USING (player_id, season)
GROUP BY ALL
