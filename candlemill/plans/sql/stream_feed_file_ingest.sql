SELECT ticker, date, open, high, low, close, volume, file_id
FROM (${parse_feed_files}) parsed JOIN feed_files USING (file_id)
QUALIFY row_number() OVER (
    PARTITION BY ticker, date ORDER BY fetched_at DESC, file_id DESC, line_no DESC
) = 1
