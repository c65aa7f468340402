-- uses: first_listings, bye_weeks
SELECT season, team, count(bye_week) AS bye_count, min(bye_week) AS first_bye, max(bye_week) AS last_bye, players
FROM (SELECT season, team, count(*) AS players FROM first_listings GROUP BY ALL)
LEFT JOIN bye_weeks USING (season, team)
GROUP BY ALL
HAVING count(bye_week) <> 1
