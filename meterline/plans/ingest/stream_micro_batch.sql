SELECT billing_month, event_hour, count(*) AS row_count FROM landed_accepted GROUP BY ALL
