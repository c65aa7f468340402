-- uses: league_backtest, matchup_sides
SELECT league_id, roster_id, season, week, week_points AS backtest_points, score AS actual_points,
       round(week_points - score, 6) AS difference
FROM league_backtest LEFT JOIN matchup_sides USING (league_id, roster_id, season, week)
QUALIFY row_number() OVER (PARTITION BY league_id, roster_id, season, week ORDER BY matchup_id DESC, is_home DESC) = 1
