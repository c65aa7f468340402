-- uses: pick_log, league_rules, league_games, all_position_points
WITH members AS (SELECT DISTINCT league_id, roster_id, season, player_id FROM pick_log WHERE status = 'valid'),
slots AS (SELECT league_id, season, rule_name AS slot, amount AS places FROM league_rules WHERE section = 'slot'),
candidates AS (
    SELECT league_id, roster_id, season, week, player_id, position AS slot,
           if(position = 'DST', points, round(points + coalesce(league_points - fantasy_points, 0), 6)) AS score
    FROM members
    JOIN all_position_points USING (player_id, season)
    LEFT JOIN league_games USING (league_id, season, player_id, week)
    WHERE points IS NOT NULL
),
own AS (
    SELECT c.*, row_number() OVER (PARTITION BY league_id, roster_id, season, week, slot ORDER BY score DESC, player_id)
                <= coalesce(places, 0) AS starts
    FROM candidates c LEFT JOIN slots USING (league_id, season, slot)
),
starting AS (
    SELECT league_id, roster_id, season, week, score FROM own WHERE starts
    UNION ALL
    SELECT league_id, roster_id, season, week, score
    FROM own JOIN slots USING (league_id, season)
    WHERE NOT starts AND own.slot IN ('RB', 'WR', 'TE') AND slots.slot = 'FLEX'
    QUALIFY row_number() OVER (PARTITION BY league_id, roster_id, season, week ORDER BY score DESC, player_id) <= places
),
calendar AS (
    SELECT DISTINCT league_id, roster_id, season, unnest(generate_series(1, amount::BIGINT)) AS week
    FROM members JOIN league_rules USING (league_id, season)
    WHERE section = 'league' AND rule_name = 'reg_season_weeks'
),
weeks AS (
    SELECT league_id, roster_id, season, week, count(score) AS starters,
           round(coalesce(sum(score), 0), 6) AS week_points
    FROM calendar LEFT JOIN starting USING (league_id, roster_id, season, week)
    GROUP BY ALL
)
SELECT *, round(sum(week_points) OVER (PARTITION BY league_id, roster_id, season ORDER BY week), 6) AS running_points
FROM weeks
