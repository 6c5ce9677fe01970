WITH synced AS (
    FROM request_warehouse
    UNION ALL BY NAME
    FROM pending_rows
    UNION ALL BY NAME
    FROM landable_records, cursors
    WHERE facts.origin = 'feed' AND facts.is_recent AND facts.is_unknown
      AND (id_cursor IS NULL OR service_request_id > id_cursor)
)
SELECT requested_datetime::DATE AS requested_date, tractce, neighborhoods_analysis_boundaries,
       service_categories, dayname(requested_datetime) AS day_of_week, agency_categories,
       count(DISTINCT service_request_id) AS daily_requests
FROM synced JOIN categorized
  ON service_name IS NOT DISTINCT FROM of_service
 AND agency_responsible IS NOT DISTINCT FROM of_agency
GROUP BY ALL
