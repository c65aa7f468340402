-- uses: first_listings, bye_weeks
SELECT player_id, season, name, position, team, bye_week
FROM first_listings JOIN bye_weeks USING (season, team)
QUALIFY count(*) OVER (PARTITION BY player_id, season) = 1
