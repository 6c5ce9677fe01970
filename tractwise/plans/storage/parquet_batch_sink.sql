SELECT strftime(landed_at, '%Y-%m-%d_%H-%M-%S') AS batch_name, count(*) AS row_count,
       count(DISTINCT service_request_id) AS requests, min(service_request_id) AS min_id,
       max(service_request_id) AS max_id, max(requested_datetime) AS latest_requested
FROM request_lake
GROUP BY ALL
