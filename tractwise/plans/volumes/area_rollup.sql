SELECT area_level, period,
       if(area_level = 'city', NULL, w.neighborhoods_analysis_boundaries)
           AS neighborhoods_analysis_boundaries,
       if(area_level = 'tract', w.tractce, NULL) AS tractce,
       if(period = 'month', last_day(requested_datetime), NULL) AS month_end_date,
       count(DISTINCT service_request_id) AS requests
FROM request_warehouse w, unnest(['tract', 'neighborhood', 'city']) levels(area_level),
     unnest(['month', 'all']) periods(period)
GROUP BY ALL
