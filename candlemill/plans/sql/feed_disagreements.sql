WITH other_feeds AS (
    SELECT 'adjusted' AS source, ticker, date, close FROM (${adjust_prices})
    UNION ALL
    SELECT 'files', ticker, date, close FROM (${stream_feed_file_ingest})
    UNION ALL
    SELECT 'frames', ticker, date, arg_max(close, row_id)
    FROM (${flatten_feed_frames}) WHERE complete GROUP BY ticker, date
), compared AS (
    SELECT ticker, source, date,
           abs(other_feeds.close - bars.close) > abs(bars.close) / 100 + 1e-9 AS differs
    FROM other_feeds LEFT JOIN (${current_bars}) bars USING (ticker, date)
)
SELECT ticker, source, count(*) AS bar_count,
       count(*) FILTER (differs IS NULL) AS missing,
       count(*) FILTER (differs) AS differing,
       min(date) FILTER (differs) AS first_difference,
       max(date) FILTER (differs) AS last_difference
FROM compared GROUP BY ticker, source
