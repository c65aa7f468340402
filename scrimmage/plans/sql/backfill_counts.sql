-- uses: players, weekly_stats, player_week
SELECT s.season,
       (SELECT count(*) FROM players WHERE season = s.season) AS players_rows,
       (SELECT count(*) FROM weekly_stats WHERE season = s.season) AS weekly_rows,
       (SELECT count(*) FROM player_week WHERE season = s.season) AS player_week_rows,
       (SELECT coalesce(sum(fantasy_points), 0) FROM player_week WHERE season = s.season) AS total_points
FROM range(2019, 2025) s(season)
