WITH documents AS (
    SELECT *, CASE WHEN json_valid(settings_json) THEN settings_json ELSE '{}' END::JSON AS settings FROM league_exports
),
members AS (
    SELECT export_id, 'league' AS section, m.key, m.value, m.type IN ('BIGINT', 'UBIGINT') AS is_ok
    FROM documents, json_each(settings) m
    WHERE m.key IN ('team_count', 'bench_size', 'reg_season_weeks', 'playoff_team_count')
    UNION ALL
    SELECT export_id, 'slot', m.key, m.value, m.type IN ('BIGINT', 'UBIGINT')
    FROM documents, json_each(settings, '$.roster_slots') m
    UNION ALL
    SELECT export_id, 'scoring', m.key, m.value, m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    FROM documents, json_each(settings, '$.scoring') m
),
latest AS (
    SELECT league_id, season, export_id
    FROM documents
    WHERE json_type(settings, '$.roster_slots') = 'OBJECT' AND json_type(settings, '$.scoring') = 'OBJECT'
      AND export_id IN (
          SELECT export_id FROM members GROUP BY ALL
          HAVING bool_and(is_ok) AND count(*) FILTER (section = 'league') = 4)
    QUALIFY row_number() OVER (PARTITION BY league_id, season ORDER BY exported_at DESC, export_id DESC) = 1
)
SELECT league_id, season, section, key AS rule_name, try_cast(value AS DOUBLE) AS amount, export_id
FROM latest JOIN members USING (export_id)
