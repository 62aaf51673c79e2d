SELECT bar_id, ticker, date,
       CASE WHEN date IS NULL THEN 'null_date'
            WHEN bar_id NOT IN (SELECT bar_id FROM (${complete_rows})) THEN 'incomplete'
            WHEN bar_id NOT IN (SELECT bar_id FROM (${complete_rows} ${latest_delivery}))
                THEN 'superseded'
            WHEN close <= 0 THEN 'invalid_close'
            ELSE 'clean' END AS outcome
FROM daily_bars
