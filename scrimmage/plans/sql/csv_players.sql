-- uses: csv_records
SELECT file_id, v[1] AS player_id, v[2] AS name, v[3] AS position, v[4] AS team,
       trunc(v[5]::DOUBLE)::BIGINT AS bye_week, trunc(v[6]::DOUBLE)::BIGINT AS season
FROM csv_records WHERE kind = 'players'
