-- uses: splits
WITH whole AS (
    SELECT split, count(*) AS split_rows, array_to_string(list_sort(list(DISTINCT season)), ',') AS seasons
    FROM splits GROUP BY split
)
SELECT split, position, n, split_rows, n / split_rows AS share,
       row_number() OVER (PARTITION BY split ORDER BY n DESC, position) AS count_rank, seasons
FROM (SELECT split, position, count(*) AS n FROM splits GROUP BY ALL) JOIN whole USING (split)
