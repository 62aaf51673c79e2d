SELECT batch_id, count(*) AS row_count,
       count(*) FILTER (date IS NULL) AS null_dates,
       count(*) - count(DISTINCT {'ticker': ticker, 'date': date}) AS duplicate_rows,
       count(*) FILTER (close <= 0) AS invalid_closes,
       CASE WHEN null_dates > 0 THEN 'null_date' WHEN duplicate_rows > 0 THEN 'duplicate_key'
            WHEN invalid_closes > 0 THEN 'invalid_close' ELSE 'passed' END AS verdict
FROM (${coerce_staged_types})
GROUP BY batch_id
