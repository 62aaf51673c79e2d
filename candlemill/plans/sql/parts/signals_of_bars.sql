-- One row per flag that is set in the features of "bars".
SELECT * FROM (
    SELECT *, unnest([if(buy_flag, 'buy', NULL), if(sell_flag, 'sell', NULL),
                      if(golden_cross, 'golden', NULL), if(death_cross, 'death', NULL)]) AS signal
    FROM (${rolling_features})
)
WHERE signal IS NOT NULL
