SELECT matchup_id, league_id, season, week, is_playoff, unnest([true, false]) AS is_home,
       unnest([home_roster_id, away_roster_id]) AS roster_id, unnest([away_roster_id, home_roster_id]) AS rival_id,
       unnest([home, away]) AS score, unnest([away, home]) AS rival_score
FROM (
    SELECT DISTINCT *, if(isnan(home_score), NULL, home_score) AS home, if(isnan(away_score), NULL, away_score) AS away
    FROM matchups
)
