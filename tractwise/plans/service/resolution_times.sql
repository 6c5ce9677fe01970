SELECT month_end_date, agency_categories, service_categories, count(*) AS requests,
       count(close_time) AS closed_requests, avg(hours_to_close) AS mean_hours,
       quantile_cont(hours_to_close, 0.5) AS median_hours,
       quantile_cont(hours_to_close, 0.9) AS p90_hours
FROM current_requests
WHERE requested_date IS NOT NULL
GROUP BY ALL
