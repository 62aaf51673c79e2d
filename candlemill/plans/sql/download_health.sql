WITH files AS (
    SELECT file_id, regexp_replace(string_split(file_path, '/')[-1], '\.csv\z', '') AS ticker,
           fetched_at, coalesce(body, '') AS content,
           regexp_split_to_array(content, '\r?\n') AS texts,
           [lower(trim(name, ' ')) FOR name IN string_split(texts[1], ',')[2:]] AS names
    FROM feed_files
), parsed AS (
    SELECT file_id, count(*) AS bars FROM (${parse_feed_files}) GROUP BY file_id
)
SELECT file_id, ticker, fetched_at,
       (len([line FOR line IN texts[2:] IF trim(line, ' ' || chr(9) || chr(13)) <> ''])
        - len([line FOR line IN texts[2:3] IF lower(line) SIMILAR TO ' *(ticker|date) *,.*']))::INT
           AS data_lines,
       coalesce(bars, 0) AS bar_count,
       CASE WHEN trim(content, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'empty'
            WHEN NOT list_has_all(names, ['open', 'high', 'low', 'close', 'volume'])
                THEN 'bad_header'
            WHEN bar_count = 0 THEN 'no_bars'
            WHEN bar_count < data_lines THEN 'lines_skipped'
            ELSE 'complete' END AS status
FROM files LEFT JOIN parsed USING (file_id)
