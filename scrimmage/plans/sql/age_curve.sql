-- uses: player_week, first_listings
WITH levels AS (
    SELECT player_id, season, position, avg(fantasy_points) AS level
    FROM player_week WHERE fantasy_points IS NOT NULL GROUP BY ALL
)
SELECT now.position, now.season - year(birth_date) AS age, count(*) AS player_seasons, avg(now.level) AS mean_level,
       count(earlier.level) AS paired, avg(now.level - earlier.level) AS mean_change
FROM levels now
JOIN first_listings USING (player_id, season)
LEFT JOIN levels earlier ON earlier.player_id = now.player_id AND earlier.season = now.season - 1
WHERE now.position IN ('QB', 'RB', 'WR', 'TE') AND birth_date IS NOT NULL
GROUP BY ALL
