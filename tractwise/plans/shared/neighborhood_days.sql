-- Current requests per neighborhood and calendar date, zeros included.
SELECT neighborhoods_analysis_boundaries, requested_date, count(service_request_id) AS requests
FROM (SELECT DISTINCT neighborhoods_analysis_boundaries FROM current_requests
      WHERE neighborhoods_analysis_boundaries IS NOT NULL AND requested_date IS NOT NULL)
CROSS JOIN calendar
LEFT JOIN current_requests USING (neighborhoods_analysis_boundaries, requested_date)
GROUP BY ALL
