WITH reached AS (
    SELECT season, draft_id, at_pick, max(pick) >= at_pick AS reaches
    FROM (SELECT *, unnest(generate_series(1, 181, 12)) AS at_pick FROM draft_picks)
    GROUP BY season, draft_id, at_pick
),
reaching AS (SELECT season, at_pick, count(*) FILTER (reaches) AS drafts_reaching FROM reached GROUP BY ALL),
gone AS (
    SELECT season, player_id, at_pick, count(DISTINCT draft_id) FILTER (reaches AND pick < at_pick) AS drafts_gone
    FROM draft_picks JOIN reached USING (season, draft_id) WHERE player_id IS NOT NULL GROUP BY ALL
)
SELECT season, player_id, at_pick, drafts_reaching, drafts_reaching - drafts_gone AS drafts_available,
       drafts_available / nullif(drafts_reaching, 0) AS availability
FROM gone JOIN reaching USING (season, at_pick)
