-- uses: league_rules
WITH defaults(section, rule_name, amount) AS (
    VALUES ('league', 'team_count', 12), ('league', 'bench_size', 7),
           ('league', 'reg_season_weeks', 14), ('league', 'playoff_team_count', 8),
           ('slot', 'QB', 1), ('slot', 'RB', 2), ('slot', 'WR', 2), ('slot', 'TE', 1),
           ('slot', 'FLEX', 1), ('slot', 'K', 1), ('slot', 'DST', 1), ('slot', 'IR', 1),
           ('scoring', 'pass_yds', 0.04), ('scoring', 'pass_td', 4), ('scoring', 'pass_int', -2),
           ('scoring', 'rush_yds', 0.1), ('scoring', 'rush_td', 6),
           ('scoring', 'receptions', 1), ('scoring', 'rec_yds', 0.1), ('scoring', 'rec_td', 6),
           ('scoring', 'special_teams_td', 6), ('scoring', 'fumbles_lost', -2), ('scoring', 'two_pt_conversions', 2)
),
expected AS (SELECT * FROM (SELECT DISTINCT league_id, season FROM league_rules), defaults)
SELECT league_id, season, section, rule_name,
       coalesce(own.amount, 0) AS league_amount, coalesce(expected.amount, 0)::DOUBLE AS default_amount,
       CASE WHEN own.amount IS NULL THEN 'missing' WHEN expected.amount IS NULL THEN 'extra' ELSE 'changed' END
           AS difference
FROM league_rules own FULL JOIN expected USING (league_id, season, section, rule_name)
WHERE league_amount <> default_amount
