-- uses: player_week
SELECT season, count(*) AS games, count(fantasy_points) AS scored_games, count(DISTINCT player_id) AS players,
       min(week) AS first_week, max(week) AS last_week
FROM player_week GROUP BY ALL
