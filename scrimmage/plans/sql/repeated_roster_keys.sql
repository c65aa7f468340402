-- uses: first_listings
SELECT kept.player_id, kept.season, count(*) AS row_count,
       count(DISTINCT r.team) AS teams, count(DISTINCT r.position) AS positions,
       kept.src_order AS kept_src_order, kept.team AS kept_team
FROM first_listings kept
JOIN raw_rosters r ON r.gsis_id = kept.player_id AND r.season = kept.season
GROUP BY ALL
HAVING count(*) > 1
