SELECT requested_datetime::DATE AS requested_date, service_categories, agency_categories,
       dayname(requested_datetime) AS day_of_week,
       count(DISTINCT service_request_id) AS daily_requests
FROM typed_feed JOIN categorized
  ON service_name IS NOT DISTINCT FROM of_service
 AND agency_responsible IS NOT DISTINCT FROM of_agency
GROUP BY ALL
