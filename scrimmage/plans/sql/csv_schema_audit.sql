-- uses: csv_lines, csv_files, csv_records
SELECT file_id, kind,
       coalesce(array_to_string(list_sort([c FOR c IN declared IF NOT list_contains(header, c)]), ','), '')
           AS missing_columns,
       coalesce(array_to_string(
           list_sort(list_distinct([c FOR c IN header IF NOT list_contains(declared, c)])), ','), '') AS extra_columns,
       (SELECT count(*) FROM csv_lines WHERE file_id = f.file_id AND line_no > 0) AS records,
       (SELECT count(*) FROM csv_records WHERE file_id = f.file_id) AS accepted_records,
       list_has_all(header, declared) AS schema_ok
FROM csv_files f
