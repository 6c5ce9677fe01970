-- Every date from the first current request to the last.
SELECT unnest(generate_series(min(requested_date), max(requested_date), INTERVAL 1 DAY))::DATE
           AS requested_date
FROM current_requests
