SELECT service_request_id, max(f.requested_datetime) AS requested_datetime,
       min(fetched_at) AS first_fetched_at, count(*) AS records,
       ceil(date_diff('microsecond', max(f.requested_datetime), time_cursor) / 8.64e10)::INT
           AS lookback_days
FROM typed_feed f
ANTI JOIN request_lake USING (service_request_id)
ANTI JOIN request_warehouse USING (service_request_id)
JOIN cursors ON time_cursor IS NOT NULL
GROUP BY service_request_id, time_cursor
HAVING bool_or(f.requested_datetime >= time_cursor) IS NOT TRUE
