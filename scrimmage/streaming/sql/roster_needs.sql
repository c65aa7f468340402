-- uses: draft_turns, draft_state
SELECT draft_id, roster_id, count(*) AS turns, max(pick) AS last_pick, max(picked_at) AS last_picked_at,
       count(*) FILTER (position = 'QB') AS qb, count(*) FILTER (position = 'RB') AS rb,
       count(*) FILTER (position = 'WR') AS wr, count(*) FILTER (position = 'TE') AS te,
       count(*) FILTER (position = 'K') AS k, count(*) FILTER (position = 'DST') AS dst,
       count(slot) - count(*) FILTER (position IN ('QB', 'RB', 'WR', 'TE', 'K', 'DST')) AS other_players,
       coalesce(min(s.open_starters), 9) AS open_starters
FROM draft_turns LEFT JOIN draft_state s USING (draft_id, pick, roster_id)
GROUP BY ALL
