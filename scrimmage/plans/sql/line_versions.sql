-- Every published line and every correction, in the weekly columns. is_current marks the one in force.
WITH versions AS (
    SELECT DISTINCT * FROM raw_stats
    UNION ALL BY NAME
    SELECT DISTINCT * FROM stat_corrections
),
shaped AS (
    SELECT player_id, season, week,
           passing_yards::DOUBLE AS pass_yds, passing_tds::DOUBLE AS pass_td, passing_interceptions::DOUBLE AS pass_int,
           rushing_yards::DOUBLE AS rush_yds, rushing_tds::DOUBLE AS rush_td,
           receptions::DOUBLE AS receptions, receiving_yards::DOUBLE AS rec_yds, receiving_tds::DOUBLE AS rec_td,
           special_teams_tds::DOUBLE AS special_teams_td,
           list_sum([0, sack_fumbles_lost, rushing_fumbles_lost, receiving_fumbles_lost])::DOUBLE AS fumbles_lost,
           list_sum([0, passing_2pt_conversions, rushing_2pt_conversions, receiving_2pt_conversions])::DOUBLE
               AS two_pt_conversions,
           {'position': position, 'opponent': opponent_team, 'correction_id': correction_id,
            'voided': coalesce(voided, false), 'arrived_at': coalesce(issued_at, published_at),
            'is_current': row_number() OVER (
                PARTITION BY player_id, season, week ORDER BY issued_at DESC NULLS LAST, correction_id DESC) = 1
           } AS line
    FROM versions
)
SELECT *, 0.04 * pass_yds + 4 * pass_td - 2 * pass_int + 0.1 * rush_yds + 6 * rush_td + receptions + 0.1 * rec_yds
          + 6 * rec_td + 6 * special_teams_td - 2 * fumbles_lost + 2 * two_pt_conversions AS fantasy_points
FROM shaped
