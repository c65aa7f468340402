-- uses: player_week
SELECT player_id, season, count(fantasy_points) AS games_played,
       round(coalesce(sum(fantasy_points), 0), 6) AS total_fantasy_points
FROM player_week GROUP BY ALL
