WITH deliveries AS (${complete_rows}),
days AS (SELECT fetched_at::DATE AS fetch_day, max(date) AS newest FROM deliveries GROUP BY ALL),
firsts AS (SELECT ticker, date, min(fetched_at) AS first_fetched_at FROM deliveries GROUP BY ALL),
marked AS (
    SELECT *, (SELECT max(newest) FROM days WHERE fetch_day < first_fetched_at::DATE) AS mark
    FROM firsts
)
SELECT *, (first_fetched_at::DATE - date)::INT AS days_late FROM marked WHERE date <= mark
