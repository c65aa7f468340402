-- uses: draft_turns, league_settings
SELECT CASE WHEN rule IS NULL THEN 'unknown'
            WHEN rule['scoring.receptions'] = 1 THEN 'full_ppr'
            WHEN rule['scoring.receptions'] = 0.5 THEN 'half_ppr'
            WHEN coalesce(rule['scoring.receptions'], 0) = 0 THEN 'standard'
            ELSE 'custom' END AS scoring_format,
       season, player_id, count(*) AS times_drafted, avg(pick) AS adp,
       min(pick) AS earliest_pick, max(pick) AS latest_pick, stddev_samp(pick) AS pick_std
FROM draft_turns LEFT JOIN league_settings USING (league_id, season)
WHERE status = 'valid'
GROUP BY ALL
