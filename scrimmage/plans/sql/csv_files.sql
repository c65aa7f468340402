-- uses: csv_lines
SELECT e.file_id, e.kind, coalesce(fields, []) AS header,
       if(e.kind = 'players', ['player_id', 'name', 'position', 'team', 'bye_week', 'season'],
          ['player_id', 'season', 'week', 'pass_yds', 'pass_td', 'pass_int', 'rush_yds', 'rush_td', 'receptions',
           'rec_yds', 'rec_td', 'special_teams_td', 'fumbles_lost', 'two_pt_conversions']) AS declared
FROM csv_exports e LEFT JOIN csv_lines l ON l.file_id = e.file_id AND line_no = 0
WHERE e.kind IN ('players', 'weekly_stats')
