SELECT * EXCLUDE (landed_at), last_day(requested_datetime) AS month_end_date,
       min(landed_at) AS first_landed_at, count(*) AS copies
FROM lake_rows
GROUP BY ALL
