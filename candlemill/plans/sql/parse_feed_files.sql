WITH files AS (
    SELECT file_id, regexp_replace(string_split(file_path, '/')[-1], '\.csv\z', '') AS ticker,
           regexp_split_to_array(body, '\r?\n') AS texts,
           [lower(trim(name, ' ')) FOR name IN string_split(texts[1], ',')[2:]] AS names
    FROM feed_files
), split AS (
    SELECT file_id, ticker, names, generate_subscripts(texts, 1)::INT AS line_no,
           string_split(unnest(texts), ',') AS fields
    FROM files
), lines AS (
    SELECT file_id, line_no, ticker, fields[1] AS date,
           fields[list_position(names, 'open') + 1] AS open,
           fields[list_position(names, 'high') + 1] AS high,
           fields[list_position(names, 'low') + 1] AS low,
           fields[list_position(names, 'close') + 1] AS close,
           fields[list_position(names, 'volume') + 1] AS volume
    FROM split WHERE line_no > 1
)
SELECT * FROM (${typed_lines}) WHERE COLUMNS(*) IS NOT NULL
