WITH synced AS (
    SELECT *, bool_or(landed_at IS NOT NULL) OVER (PARTITION BY requested_datetime::DATE)
               AS refreshed
    FROM (FROM request_warehouse UNION ALL BY NAME FROM pending_rows)
)
SELECT requested_datetime::DATE AS requested_date, tractce, neighborhoods_analysis_boundaries,
       service_categories, dayname(requested_datetime) AS day_of_week, agency_categories,
       count(DISTINCT service_request_id) AS daily_requests, refreshed
FROM synced JOIN categorized
  ON service_name IS NOT DISTINCT FROM of_service
 AND agency_responsible IS NOT DISTINCT FROM of_agency
GROUP BY ALL
