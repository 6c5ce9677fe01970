WITH pulls AS (
    SELECT fetched_at, count(*) AS records, count(*) FILTER (is_malformed) AS malformed
    FROM checked_records
    WHERE origin = 'feed'
    GROUP BY ALL
), first_seen AS (
    SELECT DISTINCT ON (service_request_id) service_request_id, fetched_at,
           date_diff('microsecond', requested_datetime, fetched_at) / 3.6e9 AS delay
    FROM typed_feed
    ORDER BY fetched_at, requested_datetime
)
SELECT pulls.*, count(service_request_id) AS new_requests,
       count(*) FILTER (delay > 48) AS late_requests, max(delay) AS max_delay_hours
FROM pulls LEFT JOIN first_seen USING (fetched_at)
GROUP BY ALL
