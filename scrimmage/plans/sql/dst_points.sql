SELECT DISTINCT team, season, week,
       if(isnan(events), NULL, events) AS event_points,
       CASE WHEN points_allowed < 0 THEN NULL WHEN points_allowed = 0 THEN 5 WHEN points_allowed <= 6 THEN 4
            WHEN points_allowed <= 13 THEN 3 WHEN points_allowed <= 17 THEN 1 WHEN points_allowed <= 27 THEN 0
            WHEN points_allowed <= 34 THEN -1 WHEN points_allowed <= 45 THEN -3 WHEN points_allowed > 45 THEN -5
       END::BIGINT AS points_tier,
       CASE WHEN yards < 0 THEN NULL WHEN yards <= 99 THEN 5 WHEN yards <= 199 THEN 3 WHEN yards <= 299 THEN 2
            WHEN yards <= 349 THEN 0 WHEN yards <= 399 THEN -1 WHEN yards <= 449 THEN -3 WHEN yards <= 499 THEN -5
            WHEN yards <= 549 THEN -6 WHEN yards > 549 THEN -7
       END::BIGINT AS yards_tier,
       event_points + points_tier + yards_tier AS dst_points
FROM (
    SELECT *, total_yards_allowed AS yards,
           sack + 2 * (interception + fumble_recovery + safety + blocked_kick + two_pt_return)
           + 6 * (interception_return_td + fumble_return_td + kickoff_return_td + punt_return_td
                  + blocked_kick_return_td) AS events
    FROM team_stats
)
