-- uses: draft_turns
WITH seated AS (
    SELECT *, if(draft_round % 2 = 1, pick - (draft_round - 1) * team_count, draft_round * team_count - pick + 1)
              AS seat
    FROM draft_turns
),
faults AS (
    SELECT t.draft_id, t.team_count, count(*) AS picks, max(t.pick) AS last_pick,
           greatest(max(t.pick), 0) - count(*) FILTER (t.pick >= 1) AS lost_picks,
           count(*) FILTER (t.status = 'skipped') AS skipped_picks,
           count(*) FILTER (t.status = 'taken') AS repeated_players,
           count(*) FILTER (t.pick >= 1 AND t.roster_id <> opener.roster_id) AS out_of_turn
    FROM seated t LEFT JOIN draft_turns opener ON opener.draft_id = t.draft_id AND opener.pick = t.seat
    GROUP BY ALL
)
SELECT *, lost_picks + skipped_picks + repeated_players + out_of_turn = 0 AS is_clean FROM faults
