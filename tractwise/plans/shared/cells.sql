-- The daily geographic mart.
SELECT requested_date, tractce, neighborhoods_analysis_boundaries, service_categories, day_of_week,
       agency_categories, count(DISTINCT service_request_id) AS daily_requests
FROM staged
GROUP BY ALL
