SELECT DATE '1970-01-01' + (floor(epoch(picked_at) / 86400) - days_back)::INT AS window_start, season, player_id,
       count(*) AS picks, avg(pick) AS adp
FROM (SELECT *, unnest(range(7)) AS days_back FROM (SELECT DISTINCT * FROM draft_picks WHERE player_id IS NOT NULL))
GROUP BY ALL
