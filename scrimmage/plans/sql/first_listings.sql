SELECT gsis_id AS player_id, season, full_name AS name, position, team, birth_date, src_order
FROM raw_rosters
WHERE gsis_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY gsis_id, season ORDER BY src_order) = 1
