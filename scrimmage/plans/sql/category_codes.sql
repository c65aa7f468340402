-- uses: player_week, splits
WITH seen AS (
    SELECT unnest(['position', 'team']) AS feature, unnest([p.position, p.team]) AS category, split
    FROM player_week p LEFT JOIN splits USING (player_id, season, week)
)
SELECT feature, category, row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS code,
       count(*) AS n, count(*) FILTER (split = 'train') AS train_rows
FROM seen WHERE category IS NOT NULL GROUP BY feature, category
