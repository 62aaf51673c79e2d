SELECT ticker, date, merged.open, merged.high, merged.low, merged.close, merged.volume,
       merged.bar_id,
       CASE WHEN held.bar_id IS NULL THEN 'inserted'
            WHEN (merged.open, merged.high, merged.low, merged.close, merged.volume)
              <> (held.open, held.high, held.low, held.close, held.volume) THEN 'updated'
            ELSE 'unchanged' END AS change
FROM (${complete_rows} ${latest_delivery}) merged
LEFT JOIN (${early_bars}) held USING (ticker, date)
