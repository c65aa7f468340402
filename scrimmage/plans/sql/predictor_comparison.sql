-- uses: baseline_predictions, splits
WITH forecasts AS (
    SELECT b.position, actual, projected,
           unnest(['trailing_5g_avg', 'season_to_date_avg', 'prior_season_avg_points']) AS predictor,
           unnest([trailing_5g_avg, season_to_date_avg, prior_season_avg_points]) AS feature
    FROM baseline_predictions b JOIN splits USING (player_id, season, week)
    WHERE b.split = 'val' AND projected IS NOT NULL
),
errors AS (
    SELECT predictor, position, count(*) AS n,
           avg(abs(projected - actual)) AS mae_baseline, sqrt(avg((projected - actual) ** 2)) AS rmse_baseline,
           avg(abs(coalesce(feature, projected) - actual)) AS mae,
           sqrt(avg((coalesce(feature, projected) - actual) ** 2)) AS rmse
    FROM forecasts GROUP BY ALL
)
SELECT *, 100 * (mae_baseline - mae) / nullif(mae_baseline, 0) AS mae_improvement_pct FROM errors
