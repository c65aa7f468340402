-- uses: draft_turns, players
SELECT draft_id, pick, league_id, season, roster_id, manager_id, player_id,
       if(starts_with(player_id, 'DST-'), 'DST', position) AS position, team_count, draft_round, status
FROM draft_turns LEFT JOIN players USING (player_id, season)
