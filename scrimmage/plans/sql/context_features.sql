-- uses: player_week, loaded_lines, first_listings
WITH games AS (
    SELECT player_id, season, week, p.position, team, line.opponent AS opponent, p.fantasy_points
    FROM player_week p JOIN loaded_lines USING (player_id, season, week)
)
SELECT player_id, season, week, season - year(birth_date) AS age,
       (SELECT count(*) FROM games e WHERE e.player_id = g.player_id AND (e.season, e.week) < (g.season, g.week))
           AS career_games,
       (SELECT count(DISTINCT s.week)
        FROM raw_schedules s
        WHERE s.game_type = 'REG' AND s.season = g.season AND s.week < g.week AND g.team IN (home_team, away_team)
          AND s.week NOT IN (SELECT week FROM games e WHERE e.player_id = g.player_id AND e.season = g.season))
           AS missed_to_date,
       (SELECT avg(e.fantasy_points)
        FROM games e
        WHERE e.season = g.season AND e.opponent = g.opponent AND e.position = g.position AND e.week < g.week)
           AS opponent_allowed_avg
FROM games g JOIN first_listings USING (player_id, season)
