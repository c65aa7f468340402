-- uses: baseline_predictions
SELECT split, coalesce(position, 'ALL') AS position, count(*) AS n,
       avg(abs(projected - actual)) AS mae, sqrt(avg((projected - actual) ** 2)) AS rmse
FROM baseline_predictions b
WHERE projected IS NOT NULL
GROUP BY split, ROLLUP (b.position)
