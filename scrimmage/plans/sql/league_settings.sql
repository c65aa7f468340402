-- The rules of each league-season as one map from 'section.rule_name' to the amount.
-- uses: league_rules
SELECT league_id, season, map_from_entries(list((section || '.' || rule_name, amount))) AS rule
FROM league_rules GROUP BY ALL
