-- uses: pick_log
SELECT DISTINCT roster_id, season, player_id FROM pick_log WHERE status = 'valid'
