-- uses: games_with_opponent
SELECT *, count(*) OVER earlier AS earlier_games, avg(points_allowed) OVER earlier AS allowed_to_date_avg
FROM (
    SELECT season, week, defense, position, sum(fantasy_points) AS points_allowed
    FROM games_with_opponent GROUP BY ALL
)
WINDOW earlier AS (PARTITION BY season, defense, position ORDER BY week
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
