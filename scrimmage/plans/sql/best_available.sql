-- The best player left after n turns ranks n + 1 at worst, so no lower rank needs trying.
-- uses: draft_turns, draft_value_board
WITH tried AS (
    SELECT draft_id, pick, season, unnest(generate_series(1, turn_no)) AS board_rank
    FROM (SELECT *, row_number() OVER (PARTITION BY draft_id ORDER BY pick) AS turn_no FROM draft_turns)
),
leaders AS (
    SELECT t.draft_id, t.pick, min(b.board_rank) AS best_rank
    FROM tried t
    JOIN draft_value_board b USING (season, board_rank)
    ANTI JOIN draft_turns gone ON gone.draft_id = t.draft_id AND gone.player_id = b.player_id AND gone.pick < t.pick
    GROUP BY ALL
)
SELECT draft_id, pick, t.player_id, best.player_id AS best_player_id, best_rank, best.draft_value AS best_value,
       CASE WHEN status = 'valid' THEN round(best.draft_value - own.draft_value, 6) END AS value_passed
FROM draft_turns t
LEFT JOIN leaders USING (draft_id, pick)
LEFT JOIN draft_value_board best ON best.season = t.season AND best.board_rank = best_rank
LEFT JOIN draft_value_board own ON own.season = t.season AND own.player_id = t.player_id
