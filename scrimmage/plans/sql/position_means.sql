-- uses: splits
SELECT position, avg(fantasy_points) AS position_mean FROM splits WHERE split = 'train' GROUP BY ALL
