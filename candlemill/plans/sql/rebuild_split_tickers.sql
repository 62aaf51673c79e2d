WITH split AS (
    SELECT ticker FROM corporate_actions WHERE kind = 'split' AND ex_date >= DATE '2025-09-13'
), held AS (
    WITH bars AS (${early_bars}) ${features}
)
SELECT *, false AS rebuilt FROM held WHERE ticker NOT IN (SELECT ticker FROM split)
UNION ALL
SELECT *, true FROM (${feature_build}) WHERE ticker IN (SELECT ticker FROM split)
