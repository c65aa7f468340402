-- uses: format_games
WITH totals AS (
    SELECT scoring_format, season, player_id, position, count(points) AS games,
           round(coalesce(sum(points), 0), 6) AS total_points
    FROM format_games WHERE position IN ('QB', 'RB', 'WR', 'TE') GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY scoring_format, season ORDER BY total_points DESC) AS overall_rank,
       rank() OVER (PARTITION BY scoring_format, season, position ORDER BY total_points DESC) AS position_rank
FROM totals
