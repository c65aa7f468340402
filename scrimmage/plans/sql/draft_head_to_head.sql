-- uses: pick_log, backtest_totals
WITH weeks AS (
    SELECT * FROM (SELECT DISTINCT draft_id, season, roster_id FROM pick_log WHERE status = 'valid')
    JOIN backtest_totals USING (roster_id, season)
)
SELECT draft_id, season, own.roster_id,
       count(*) FILTER (own.week_points > rival.week_points) AS wins,
       count(*) FILTER (own.week_points < rival.week_points) AS losses,
       count(*) FILTER (own.week_points = rival.week_points AND own.roster_id <> rival.roster_id) AS ties,
       max(own.running_points) FILTER (week = 14) AS season_points,
       1 + count(*) FILTER (week = 14 AND rival.running_points > own.running_points) AS draft_rank
FROM weeks own JOIN weeks rival USING (draft_id, season, week)
GROUP BY ALL
