WITH RECURSIVE passes AS (
    SELECT ticker, 0 AS rounds, count(*) AS total, list(simple_return) AS remaining
    FROM (${returns}) GROUP BY ticker HAVING total >= 20
    UNION ALL
    SELECT ticker, rounds + 1, total, inliers
    FROM (
        SELECT *, [r FOR r IN remaining IF abs(r - mean) - 3 * deviation <= 1e-9] AS inliers
        FROM (
            SELECT *, list_avg(remaining) AS mean, list_stddev_samp(remaining) AS deviation
            FROM passes
        )
    )
    WHERE len(inliers) < len(remaining)
)
SELECT ticker, rounds, len(remaining) AS kept, total - kept AS removed,
       list_avg(remaining) AS mean_return, list_stddev_samp(remaining) AS volatility
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY ticker)
