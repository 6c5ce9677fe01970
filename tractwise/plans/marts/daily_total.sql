SELECT requested_date, service_categories, agency_categories, day_of_week,
       count(DISTINCT service_request_id) AS daily_requests
FROM staged
GROUP BY ALL
