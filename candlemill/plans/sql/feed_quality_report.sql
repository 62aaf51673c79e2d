WITH checked AS (
    SELECT bar_id, date_trunc('month', fetched_at)::DATE AS fetch_month,
           date IS NULL AS date_present,
           row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at, bar_id) > 1
               AS key_unique,
           (isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)) IS NOT TRUE
               OR volume IS NULL AS values_present,
           isfinite(close) AND close <= 0 AS close_positive,
           isfinite(high) AND isfinite(low) AND high < low AS high_not_below_low,
           volume < 0 AS volume_not_negative
    FROM daily_bars
)
SELECT fetch_month, expectation, count(*) AS rows_checked, count(*) FILTER (failed) AS failures,
       min(bar_id) FILTER (failed) AS first_bar_id, failures = 0 AS passed
FROM checked UNPIVOT INCLUDE NULLS (failed FOR expectation IN (
    date_present, key_unique, values_present,
    close_positive, high_not_below_low, volume_not_negative
))
GROUP BY fetch_month, expectation
