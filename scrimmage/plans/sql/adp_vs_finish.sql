-- uses: draft_adp, all_position_points
WITH finished AS (
    SELECT player_id, season, a.position, adp, adp_position_rank,
           round(coalesce(sum(points) FILTER (week BETWEEN 1 AND 14), 0), 6) AS season_points
    FROM draft_adp a LEFT JOIN all_position_points USING (player_id, season)
    WHERE a.position IN ('QB', 'RB', 'WR', 'TE', 'K', 'DST')
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY season, position ORDER BY season_points DESC) AS finish_rank,
       adp_position_rank - finish_rank AS rank_gain
FROM finished
