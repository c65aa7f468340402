-- uses: corrected_player_week, line_versions, players
WITH cutoffs AS (
    SELECT season, week, min(kickoff_at) AS cutoff FROM raw_schedules GROUP BY ALL HAVING cutoff IS NOT NULL
),
views AS (
    SELECT player_id, season, week, cutoff, unnest([false, true]) AS is_final
    FROM corrected_player_week JOIN cutoffs USING (season, week)
),
leaders AS (
    SELECT v.*, l.season AS game_season, l.week AS game_week, l.fantasy_points AS points, l.line
    FROM views v
    JOIN line_versions l ON l.player_id = v.player_id AND (l.season, l.week) < (v.season, v.week)
                        AND (v.is_final OR l.line.arrived_at < v.cutoff)
    JOIN players p ON p.player_id = l.player_id AND p.season = l.season AND p.name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY v.player_id, v.season, v.week, v.is_final, l.season, l.week
                               ORDER BY l.line.correction_id IS NULL, l.line.arrived_at DESC, l.line.correction_id DESC) = 1
),
history AS (
    SELECT *, row_number() OVER (PARTITION BY player_id, season, week, is_final
                                 ORDER BY game_season DESC, game_week DESC) AS games_ago
    FROM leaders WHERE NOT line.voided AND line.position IN ('QB', 'RB', 'WR', 'TE', 'K')
),
seen AS (
    SELECT player_id, season, week, cutoff, is_final,
           avg(points) FILTER (games_ago <= 3) AS trailing_3g_avg,
           avg(points) FILTER (games_ago <= 5) AS trailing_5g_avg,
           avg(points) FILTER (game_season = season) AS season_to_date_avg,
           sum(coalesce(points, 0)) FILTER (game_season = season - 1) AS prior_season_total_points,
           (sum((points IS NOT NULL)::INT) FILTER (game_season = season - 1))::BIGINT AS prior_season_games_played,
           avg(points) FILTER (game_season = season - 1) AS prior_season_avg_points
    FROM views LEFT JOIN history USING (player_id, season, week, cutoff, is_final)
    GROUP BY player_id, season, week, cutoff, is_final
),
listed AS (
    SELECT *, [trailing_3g_avg, trailing_5g_avg, season_to_date_avg, prior_season_total_points,
               prior_season_games_played, prior_season_avg_points] AS figures
    FROM seen
),
compared AS (
    SELECT k.* EXCLUDE (is_final, figures),
           len(list_filter(list_zip(k.figures, f.figures), lambda pair:
               coalesce(abs(pair[1] - pair[2]) > 0.000001, (pair[1] IS NULL) <> (pair[2] IS NULL)))) AS leaked_features
    FROM listed k JOIN listed f USING (player_id, season, week)
    WHERE f.is_final AND NOT k.is_final
)
SELECT * FROM compared WHERE leaked_features > 0
