SELECT *, count(*) OVER (PARTITION BY ticker) AS bar_count
FROM (${feature_build})
QUALIFY date = max(date) OVER (PARTITION BY ticker)
