-- The non-empty lines of each upload, numbered from 0 for the header, with their fields.
WITH numbered AS (
    SELECT file_id, kind, unnest(texts) AS text, generate_subscripts(texts, 1) AS place
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n|\r$') AS texts
        FROM csv_exports
    )
)
SELECT file_id, kind, row_number() OVER (PARTITION BY file_id ORDER BY place) - 1 AS line_no,
       regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)*') AS well_quoted,
       [if(regexp_full_match(f, '".*"'), replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM numbered WHERE text <> ''
