-- uses: pick_log
SELECT *, CASE WHEN position IS NOT NULL THEN rank() OVER (PARTITION BY season, position ORDER BY adp) END
              AS adp_position_rank
FROM (
    SELECT player_id, season, position, count(*) AS times_drafted, avg(pick::DOUBLE) AS adp
    FROM pick_log WHERE status = 'valid' GROUP BY ALL
)
