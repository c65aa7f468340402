-- uses: baseline_predictions
SELECT position, (2 * floor(round(projected, 6) / 2))::BIGINT AS band_low, count(*) AS n,
       avg(projected) AS mean_projected, avg(actual) AS mean_actual, avg(abs(projected - actual)) AS mae,
       count(*) FILTER (projected - actual > 0.000001) AS too_high
FROM baseline_predictions
WHERE split = 'test' AND projected IS NOT NULL
GROUP BY ALL
