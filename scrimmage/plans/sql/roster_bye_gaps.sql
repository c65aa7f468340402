-- uses: pick_log, players, bye_weeks
WITH defense_byes AS (
    SELECT 'DST-' || team AS player_id, season, min(bye_week) AS bye_week
    FROM bye_weeks GROUP BY ALL HAVING count(*) = 1
),
members AS (
    SELECT DISTINCT roster_id, season, player_id, l.position,
           if(starts_with(player_id, 'DST-'), d.bye_week, p.bye_week) AS bye
    FROM pick_log l LEFT JOIN players p USING (player_id, season) LEFT JOIN defense_byes d USING (player_id, season)
    WHERE status = 'valid' AND l.position IN ('QB', 'RB', 'WR', 'TE', 'K', 'DST')
),
depth AS (
    SELECT roster_id, season, week, position, if(position IN ('RB', 'WR'), 2, 1) AS places,
           count(*) AS held, count(*) FILTER (bye IS DISTINCT FROM week) AS present
    FROM (SELECT *, unnest(range(1, 15)) AS week FROM members) GROUP BY ALL
)
SELECT roster_id, season, week, sum(held - present)::BIGINT AS players_on_bye,
       (sum(least(held, places)) + bool_or(position IN ('RB', 'WR', 'TE') AND held > places)::INT)::BIGINT
           AS slots_full,
       (sum(least(present, places)) + bool_or(position IN ('RB', 'WR', 'TE') AND present > places)::INT)::BIGINT
           AS slots_left
FROM depth GROUP BY ALL HAVING slots_left < slots_full
