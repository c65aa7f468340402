-- uses: roster_players, best_lineup
WITH weeks AS (
    SELECT roster_id, season, week, count(slot) AS starters, round(coalesce(sum(points), 0), 6) AS week_points
    FROM (SELECT DISTINCT roster_id, season, unnest(range(1, 15)) AS week FROM roster_players)
    LEFT JOIN best_lineup USING (roster_id, season, week)
    GROUP BY ALL
)
SELECT *, round(sum(week_points) OVER (PARTITION BY roster_id, season ORDER BY week), 6) AS running_points FROM weeks
