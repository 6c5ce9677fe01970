SELECT week_end_date, tractce, neighborhoods_analysis_boundaries, service_categories,
       agency_categories, count(DISTINCT service_request_id) AS daily_requests
FROM staged
GROUP BY ALL
