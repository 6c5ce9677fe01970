SELECT mart, if(mart = 'weekly_by_geo', week_end_date, requested_date) AS period_date,
       if(mart = 'daily_total', NULL, s.tractce) AS tractce,
       if(mart = 'daily_total', NULL, s.neighborhoods_analysis_boundaries)
           AS neighborhoods_analysis_boundaries,
       service_categories, agency_categories,
       if(mart = 'weekly_by_geo', NULL, s.day_of_week) AS day_of_week,
       count(DISTINCT service_request_id) AS daily_requests
FROM staged s, unnest(['daily_total', 'daily_by_geo', 'weekly_by_geo']) marts(mart)
GROUP BY ALL
