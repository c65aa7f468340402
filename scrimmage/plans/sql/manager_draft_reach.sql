-- uses: draft_turns
SELECT manager_id, season, count(DISTINCT draft_id) AS drafts, count(*) AS picks,
       avg(reach) AS mean_reach, avg(abs(reach)) AS mean_abs_reach, count(*) FILTER (reach >= 12) AS big_reaches
FROM (SELECT *, avg(pick) OVER (PARTITION BY player_id, season) - pick AS reach FROM draft_turns WHERE status = 'valid')
WHERE manager_id IS NOT NULL AND auto_pick IS NOT TRUE
GROUP BY ALL
