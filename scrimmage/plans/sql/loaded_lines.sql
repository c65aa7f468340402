-- uses: line_versions
SELECT * FROM line_versions WHERE line.correction_id IS NULL AND line.position IN ('QB', 'RB', 'WR', 'TE', 'K')
