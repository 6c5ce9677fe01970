SELECT tractce, window_start, window_start + INTERVAL 24 HOUR AS window_end,
       count(DISTINCT service_request_id) AS requests
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, requested_datetime) - to_hours(unnest([0, 6, 12, 18]))
                    AS window_start
      FROM request_lake
      WHERE requested_datetime IS NOT NULL AND tractce IS NOT NULL)
GROUP BY ALL
