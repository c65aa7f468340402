-- uses: weekly_stats, first_listings, players
SELECT w.player_id, w.season,
       CASE WHEN f.player_id IS NULL THEN 'not_on_roster' WHEN p.player_id IS NULL THEN 'bad_bye' ELSE 'null_name' END
           AS reason,
       count(*) AS line_count, min(week) AS first_week, max(week) AS last_week
FROM weekly_stats w
LEFT JOIN first_listings f USING (player_id, season)
LEFT JOIN players p USING (player_id, season)
WHERE p.name IS NULL
GROUP BY ALL
