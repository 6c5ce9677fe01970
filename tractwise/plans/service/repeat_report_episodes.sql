WITH reports AS (
    SELECT service_request_id, service_name, requested_datetime AS time,
           regexp_replace(trim(upper(address), ' '), ' +', ' ', 'g') AS place
    FROM current_requests
    WHERE NOT contains(lower(address), 'specific address') AND place <> ''
      AND requested_datetime IS NOT NULL AND service_name IS NOT NULL
), pauses AS (
    SELECT *, time > lag(time) OVER (PARTITION BY place, service_name ORDER BY time)
               + INTERVAL 24 HOUR
                  AS after_pause
    FROM reports
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY place, service_name ORDER BY time)
                  AS episode
    FROM pauses
)
SELECT first(service_request_id ORDER BY time, service_request_id) AS first_request_id, place,
       service_name, min(time) AS started_at, max(time) AS ended_at, count(*) AS reports
FROM numbered
GROUP BY place, service_name, episode
