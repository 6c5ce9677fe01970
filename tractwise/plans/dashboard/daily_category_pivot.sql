SELECT requested_date, tractce, neighborhoods_analysis_boundaries, agency_categories,
       max(daily_requests) FILTER (service_categories = 'health_related') AS health_related,
       max(daily_requests) FILTER (service_categories = 'homeless_related') AS homeless_related,
       max(daily_requests) FILTER (service_categories = 'other') AS other,
       max(daily_requests) FILTER (service_categories = 'weather_related') AS weather_related
FROM cells
GROUP BY ALL
