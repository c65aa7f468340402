-- uses: pick_log
WITH own AS (
    SELECT *, row_number() OVER (PARTITION BY draft_id, roster_id, position ORDER BY pick)
              <= CASE WHEN position IN ('RB', 'WR') THEN 2 WHEN position IN ('QB', 'TE', 'K', 'DST') THEN 1 ELSE 0 END
              AS in_own
    FROM pick_log WHERE status = 'valid'
),
flex AS (
    SELECT *, pick IS NOT DISTINCT FROM min(pick) FILTER (NOT in_own AND position IN ('RB', 'WR', 'TE'))
                                        OVER (PARTITION BY draft_id, roster_id) AS in_flex
    FROM own
)
SELECT draft_id, pick, roster_id, player_id, position, count(*) OVER turns AS roster_pick_no,
       CASE WHEN in_own THEN position WHEN in_flex THEN 'FLEX'
            WHEN count(*) FILTER (NOT in_own AND NOT in_flex) OVER turns <= 7 THEN 'BENCH' ELSE 'OVER' END AS slot,
       9 - count(*) FILTER (in_own OR in_flex) OVER turns AS open_starters
FROM flex
WINDOW turns AS (PARTITION BY draft_id, roster_id ORDER BY pick)
