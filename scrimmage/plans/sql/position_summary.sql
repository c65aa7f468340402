-- uses: player_week
SELECT position, count(fantasy_points) AS games, avg(fantasy_points) AS mean_points,
       round_even(round(avg(fantasy_points) * 1000000) / 10000, 0) / 100 AS mean_rounded
FROM player_week WHERE position IS NOT NULL GROUP BY position
