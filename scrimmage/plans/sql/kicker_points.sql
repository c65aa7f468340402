SELECT DISTINCT player_id, season, week, if(isnan(points), NULL, points) AS kicker_points
FROM (
    SELECT *, pat_made + 0 * pat_missed + 3 * fg_made_0_39 + 4 * fg_made_40_49 + 5 * fg_made_50_59
              + 6 * fg_made_60_plus - fg_missed AS points
    FROM kicker_stats
)
