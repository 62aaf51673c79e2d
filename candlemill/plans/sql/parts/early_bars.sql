-- The current bars as known at the end of the first run's day.
${complete_rows} AND fetched_at < TIMESTAMP '2025-09-13' ${latest_delivery}
