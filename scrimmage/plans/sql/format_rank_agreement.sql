-- uses: scoring_formats
WITH pairs AS (
    SELECT other.scoring_format, season, other.position, other.position_rank AS a, base.position_rank AS b
    FROM scoring_formats other JOIN scoring_formats base USING (season, player_id)
    WHERE other.scoring_format <> 'full_ppr' AND base.scoring_format = 'full_ppr'
)
SELECT scoring_format, season, position, count(*) AS players, count(*) FILTER (a <> b) AS moved,
       avg(abs(a - b)) AS mean_shift, max(abs(a - b)) AS max_shift,
       nullif(corr(a, b), 'NaN'::DOUBLE) AS rank_correlation, count(*) FILTER (a <= 12 AND b <= 12) AS top12_kept
FROM pairs GROUP BY scoring_format, season, position
