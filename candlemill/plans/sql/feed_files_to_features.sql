WITH bars AS (${stream_feed_file_ingest})
SELECT * FROM (${features}) QUALIFY min(close) OVER () > 0
