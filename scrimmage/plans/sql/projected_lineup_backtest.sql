-- uses: roster_players, all_position_points, backtest_totals
WITH form AS (
    SELECT *, coalesce(avg(points) OVER (
        PARTITION BY player_id ORDER BY season, week ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) AS projection
    FROM all_position_points
),
own AS (
    SELECT *, row_number() OVER (PARTITION BY roster_id, season, week, position
                                 ORDER BY round(projection, 6) DESC, player_id)
              <= if(position IN ('RB', 'WR'), 2, 1) AS starts
    FROM roster_players JOIN form USING (player_id, season)
),
starting AS (
    SELECT * FROM own WHERE starts
    UNION ALL
    SELECT * FROM own WHERE NOT starts AND position IN ('RB', 'WR', 'TE')
    QUALIFY row_number() OVER (PARTITION BY roster_id, season, week ORDER BY round(projection, 6) DESC, player_id) = 1
)
SELECT roster_id, season, week, round(coalesce(sum(projection), 0), 6) AS projected_points,
       round(coalesce(sum(points), 0), 6) AS actual_points, week_points AS best_points,
       round(week_points - coalesce(sum(points), 0), 6) AS points_lost
FROM backtest_totals LEFT JOIN starting USING (roster_id, season, week)
GROUP BY roster_id, season, week, week_points
