SELECT ticker, date, volume, vol_ma_20, vol_ma_50, relative_volume,
       (sum(coalesce(sign(price_change), 0)::BIGINT * volume)
           OVER (PARTITION BY ticker ORDER BY date))::BIGINT AS on_balance_volume
FROM (${all_rolling_features})
