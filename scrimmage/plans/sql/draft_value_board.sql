-- uses: players, season_totals
WITH ranked AS (
    SELECT p.season, p.player_id, position, total_fantasy_points AS projection,
           row_number() OVER (PARTITION BY p.season, position ORDER BY projection DESC, p.player_id) AS position_rank
    FROM players p JOIN season_totals t ON t.player_id = p.player_id AND t.season = p.season - 1
    WHERE position IN ('QB', 'RB', 'WR', 'TE') AND games_played > 0
),
valued AS (
    SELECT *, coalesce(max(projection) FILTER (position_rank = if(position IN ('QB', 'TE'), 13, 25))
                       OVER (PARTITION BY season, position), 0) AS replacement,
           round(projection - replacement, 6) AS draft_value
    FROM ranked
)
SELECT *, row_number() OVER (PARTITION BY season ORDER BY draft_value DESC, player_id) AS board_rank FROM valued
