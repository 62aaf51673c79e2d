SELECT fetched_at::DATE AS fetch_day, count(*) AS row_count,
       count(*) FILTER (date IS NULL) AS null_dates,
       count(*) FILTER (volume IS NULL OR
           (isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)) IS NOT TRUE
       ) AS incomplete,
       count(*) FILTER (isfinite(close) AND close <= 0) AS invalid_closes,
       count(*) FILTER (date < fetched_at::DATE) AS late_rows,
       max(date) AS newest_date, null_dates > 0 OR invalid_closes > 0 AS alert
FROM daily_bars GROUP BY fetch_day
