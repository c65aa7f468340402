-- The accepted records, with their declared fields in declared order as the list v.
-- uses: csv_lines, csv_files
WITH bound AS (
    SELECT file_id, kind,
           [if(f IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null'), NULL, f)
            FOR f IN [fields[list_position(header, name)] FOR name IN declared]] AS v
    FROM csv_lines JOIN csv_files USING (file_id, kind)
    WHERE line_no > 0 AND well_quoted AND len(fields) = len(header) AND list_has_all(header, declared)
)
SELECT * FROM bound
WHERE list_count(if(kind = 'players', [v[1], v[5], v[6]], v[1:3])) = 3
  AND list_bool_and([regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                     FOR f IN if(kind = 'players', v[5:], v[2:])])
