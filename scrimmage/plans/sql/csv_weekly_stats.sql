-- uses: csv_records
SELECT file_id, v[1] AS player_id, trunc(v[2]::DOUBLE)::BIGINT AS season, trunc(v[3]::DOUBLE)::BIGINT AS week,
       v[4]::DOUBLE AS pass_yds, v[5]::DOUBLE AS pass_td, v[6]::DOUBLE AS pass_int,
       v[7]::DOUBLE AS rush_yds, v[8]::DOUBLE AS rush_td,
       v[9]::DOUBLE AS receptions, v[10]::DOUBLE AS rec_yds, v[11]::DOUBLE AS rec_td,
       v[12]::DOUBLE AS special_teams_td, v[13]::DOUBLE AS fumbles_lost, v[14]::DOUBLE AS two_pt_conversions
FROM csv_records WHERE kind = 'weekly_stats'
