-- uses: roster_players, all_position_points
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY roster_id, season, week, position ORDER BY points DESC, player_id) AS depth,
           CASE WHEN depth <= if(position IN ('RB', 'WR'), 2, 1) THEN position
                WHEN position IN ('RB', 'WR', 'TE') THEN 'FLEX' END AS slot
    FROM roster_players JOIN all_position_points USING (player_id, season)
    WHERE week BETWEEN 1 AND 14 AND points IS NOT NULL
)
SELECT roster_id, season, week, slot,
       row_number() OVER (PARTITION BY roster_id, season, week, slot ORDER BY points DESC, player_id) AS slot_no,
       player_id, position, points
FROM ranked
WHERE slot IS NOT NULL
QUALIFY slot <> 'FLEX' OR slot_no = 1
