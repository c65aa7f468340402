-- uses: corrected_player_week
SELECT player_id, season, count(fantasy_points) AS games_played,
       round(coalesce(sum(fantasy_points), 0), 6) AS total_fantasy_points, count(correction_id) AS corrected_games
FROM corrected_player_week GROUP BY ALL
