-- uses: matchup_sides, league_settings
WITH records AS (
    SELECT league_id, season, roster_id, count(*) FILTER (score > rival_score) AS wins,
           count(*) FILTER (score < rival_score) AS losses, count(*) FILTER (score = rival_score) AS ties,
           round(sum(score), 6) AS points_for, round(sum(rival_score), 6) AS points_against
    FROM matchup_sides
    WHERE NOT is_playoff AND roster_id IS NOT NULL AND rival_id IS NOT NULL AND score + rival_score IS NOT NULL
    GROUP BY ALL
)
SELECT records.*,
       row_number() OVER (PARTITION BY league_id, season ORDER BY wins + ties / 2 DESC, points_for DESC, roster_id)
           AS standing,
       standing <= coalesce(rule['league.playoff_team_count'], 8) AS in_playoffs
FROM records LEFT JOIN league_settings USING (league_id, season)
