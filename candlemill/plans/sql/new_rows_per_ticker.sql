WITH new_bars AS (SELECT * FROM (${current_bars}) WHERE date > DATE '2025-09-12')
SELECT ticker, count(date) AS new_rows, min(date) AS first_new_date, max(date) AS last_new_date,
       count(date) = 0 AS skipped,
       (SELECT count(*) FROM new_bars JOIN listings USING (ticker)) AS batch_rows
FROM listings LEFT JOIN new_bars USING (ticker)
GROUP BY ticker
