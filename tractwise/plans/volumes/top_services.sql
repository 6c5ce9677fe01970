SELECT neighborhoods_analysis_boundaries, month_end_date,
       (row_number() OVER (area_month ORDER BY requests DESC, service_name))::INT AS position,
       service_name, requests, requests / sum(requests) OVER area_month AS share
FROM (SELECT neighborhoods_analysis_boundaries, month_end_date, service_name, count(*) AS requests
      FROM current_requests
      GROUP BY ALL)
WHERE COLUMNS(*) IS NOT NULL
WINDOW area_month AS (PARTITION BY neighborhoods_analysis_boundaries, month_end_date)
QUALIFY position <= 5
