-- uses: league_games
SELECT league_id, season, player_id, count(*) AS games,
       round(sum(league_points), 6) AS league_points, round(sum(fantasy_points), 6) AS default_points
FROM league_games WHERE fantasy_points IS NOT NULL GROUP BY ALL
