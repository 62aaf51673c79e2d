WITH examples AS (
    SELECT date_trunc('month', date)::DATE AS period,
           least(greatest(simple_return, -0.1), 0.1) AS y,
           lag(y, 1) OVER series AS a, lag(y, 2) OVER series AS b
    FROM (${returns})
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
    QUALIFY b IS NOT NULL
), months AS (SELECT DISTINCT period AS month_start FROM examples WHERE year(period) = 2025),
fits AS (
    SELECT month_start, count(y) AS train_rows,
           var_pop(a) * var_pop(b) - covar_pop(a, b) ^ 2 AS spread,
           if(spread > 1e-12 * avg(a * a) * avg(b * b), spread, NULL) AS determinant,
           (covar_pop(a, y) * var_pop(b) - covar_pop(b, y) * covar_pop(a, b)) / determinant
               AS weight_1,
           (covar_pop(b, y) * var_pop(a) - covar_pop(a, y) * covar_pop(a, b)) / determinant
               AS weight_2,
           avg(y) - weight_1 * avg(a) - weight_2 * avg(b) AS intercept
    FROM months LEFT JOIN examples ON period < month_start
    GROUP BY month_start
)
SELECT month_start, train_rows, count(*) AS test_rows, intercept, weight_1, weight_2,
       sqrt(avg((y - intercept - weight_1 * a - weight_2 * b) ^ 2)) AS rmse,
       sqrt(avg(y ^ 2)) AS baseline_rmse
FROM fits JOIN examples ON period = month_start
GROUP BY month_start, train_rows, intercept, weight_1, weight_2
