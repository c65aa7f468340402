-- uses: roster_players, player_week
WITH own AS (
    SELECT roster_id, season, week, position, fantasy_points,
           row_number() OVER (PARTITION BY roster_id, season, week, position ORDER BY fantasy_points DESC, player_id)
               <= if(position IN ('RB', 'WR'), 2, 1) AS starts
    FROM roster_players JOIN player_week USING (player_id, season)
    WHERE week BETWEEN 1 AND 14 AND fantasy_points IS NOT NULL AND position IN ('QB', 'RB', 'WR', 'TE')
)
SELECT roster_id, season, week, count(*) FILTER (starts) + bool_or(NOT starts AND position <> 'QB')::INT AS starters,
       round(sum(fantasy_points) FILTER (starts)
             + coalesce(max(fantasy_points) FILTER (NOT starts AND position <> 'QB'), 0), 6) AS offense_points
FROM own GROUP BY ALL
