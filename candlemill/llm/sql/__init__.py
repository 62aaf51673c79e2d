"""DuckDB reference queries for selected corpus reports, run on views named after the input tables.

The queries favor readability over performance and share no logic with the Spark implementations.
The tests compare the results of the two.
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, size, unnest(
        [array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]
    ) AS passage
    FROM (SELECT *, least(len(words), 10) AS size FROM worded WHERE doc_id IS NULL)
    WHERE size > 0
), runs AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start, unnest(
        [array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]
    ) AS passage
    FROM worded, (SELECT DISTINCT size FROM windows)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
        FROM runs JOIN windows USING (size, passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
"""

# SQL cannot verify checksums, so this query is only valid for text without checksummed tokens.
GENERIC_SECRET_SPANS = r"""
WITH kinds (place, kind, pattern, valid) AS (
    VALUES
        (1, 'assign',
         '(?:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?[a-z0-9+/_.=-]+',
         '[a-z_]+["'']? *[:=] *["'']?[a-z0-9+/_.=-]{6,}'),
        (2, 'access', 'AKIA[A-Z0-9]+', '.{20,}'),
        (3, 'hex', '[0-9a-f]{24,}', '.*')
), views AS (
    SELECT doc_id, kinds.*, if(kind = 'assign',
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), text) AS text
    FROM documents, kinds
), matches AS (
    SELECT doc_id, place, kind, valid, unnest(range(len(found))) AS number,
           unnest(found) AS secret, unnest(gaps[:len(found)]) AS gap
    FROM (
        SELECT *, regexp_extract_all(text, pattern) AS found,
               regexp_split_to_array(text, pattern) AS gaps
        FROM views
    )
), located AS (
    SELECT *,
        sum(length(gap) + length(secret)) OVER (PARTITION BY doc_id, kind ORDER BY number) AS stop
    FROM matches
), listed AS (
    SELECT doc_id, count(*) FILTER (kind = 'assign') AS n_assign,
           count(*) FILTER (kind = 'access') AS n_access, count(*) FILTER (kind = 'hex') AS n_hex,
           string_agg(concat_ws(':', kind, stop - length(secret), stop), ','
                      ORDER BY stop - length(secret), place) AS listing
    FROM located
    WHERE regexp_full_match(secret, valid)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_assign, 0) AS n_assign, coalesce(n_access, 0) AS n_access,
       coalesce(n_hex, 0) AS n_hex, sha256(coalesce(listing, '')) AS base_sha256,
       coalesce(listing, '') AS spans
FROM documents LEFT JOIN listed USING (doc_id)
"""

URL_VERDICTS = """
WITH rules (verdict, site, folder) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, site || folder AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts
LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, folder)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || folder) DESC) = 1
"""

STRIPPED_BOILERPLATE = """
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
    )
), boilerplate AS (
    SELECT source, bare, true AS goes
    FROM lines JOIN (SELECT source, count(*) AS total FROM documents GROUP BY source) USING (source)
    WHERE bare <> ''
    GROUP BY source, bare, total
    HAVING count(DISTINCT doc_id) >= 3 AND 10 * count(DISTINCT doc_id) > total
), rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(goes) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), '') AS kept
    FROM lines LEFT JOIN boilerplate USING (source, bare)
    GROUP BY doc_id
)
SELECT doc_id, source AS host, coalesce(kept, text) AS text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

REPEATED_PASSAGES = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place
    FROM (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage))
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""
