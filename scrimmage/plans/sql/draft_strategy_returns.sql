-- uses: pick_log, backtest_totals
WITH openings AS (
    SELECT roster_id, season,
           array_to_string(
               list(if(position IN ('QB', 'RB', 'WR', 'TE', 'K', 'DST'), position, 'OTHER')
                    ORDER BY pick, draft_id)[1:3],
               '-') AS opening
    FROM pick_log WHERE status = 'valid' GROUP BY roster_id, season HAVING count(*) >= 3
)
SELECT season, opening, count(*) AS rosters, avg(running_points) AS mean_points,
       median(running_points) AS median_points, stddev_samp(running_points) AS std_points
FROM openings JOIN backtest_totals USING (roster_id, season)
WHERE week = 14
GROUP BY ALL
