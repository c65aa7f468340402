-- uses: draft_value_board
SELECT draft_id, season, position,
       row_number() OVER (PARTITION BY draft_id, season, position ORDER BY position_rank) AS choice_no,
       player_id, draft_value
FROM (SELECT DISTINCT draft_id, season FROM draft_picks)
JOIN draft_value_board USING (season)
ANTI JOIN draft_picks USING (draft_id, season, player_id)
QUALIFY choice_no <= 3
