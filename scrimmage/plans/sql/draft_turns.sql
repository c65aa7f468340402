SELECT *, count(DISTINCT roster_id) OVER (PARTITION BY draft_id) AS team_count,
       ceil(pick / team_count)::BIGINT AS draft_round,
       CASE WHEN player_id IS NULL THEN 'skipped'
            WHEN pick > min(pick) OVER (PARTITION BY draft_id, player_id) THEN 'taken'
            ELSE 'valid' END AS status
FROM (SELECT DISTINCT * FROM draft_picks)
