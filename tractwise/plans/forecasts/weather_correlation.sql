WITH counts AS (
    SELECT service_categories, requested_date, count(service_request_id) AS requests
    FROM (SELECT DISTINCT service_categories FROM current_requests WHERE requested_date IS NOT NULL)
    CROSS JOIN calendar
    LEFT JOIN current_requests USING (service_categories, requested_date)
    GROUP BY ALL
), observed AS (
    FROM daily_weather
    UNPIVOT (value FOR of_measure IN (temperature_c, precipitation_mm, sun_hours, daylight_hours))
    WHERE kind = 'observed' AND isfinite(value)
)
SELECT service_categories, measure, lag_days, count(value) AS days,
       if(count(DISTINCT value) > 1 AND count(DISTINCT requests) FILTER (value IS NOT NULL) > 1,
          corr(requests, value), NULL) AS correlation
FROM counts
CROSS JOIN unnest(['temperature_c', 'precipitation_mm', 'sun_hours', 'daylight_hours']) m(measure)
CROSS JOIN unnest([0, 1, 2]) lags(lag_days)
LEFT JOIN observed ON of_measure = measure AND weather_date = requested_date - lag_days
GROUP BY ALL
