WITH taken AS (
    FROM staged WHERE requested_date IS NOT NULL AND neighborhoods_analysis_boundaries IS NOT NULL
), weeks AS (
    SELECT unnest(generate_series(min(week_end_date), max(week_end_date), INTERVAL 7 DAY))::DATE
               AS week_end_date
    FROM taken
), counts AS (
    SELECT neighborhoods_analysis_boundaries, service_categories, week_end_date,
           count(DISTINCT service_request_id) AS requests
    FROM (SELECT DISTINCT neighborhoods_analysis_boundaries, service_categories FROM taken)
    CROSS JOIN weeks
    LEFT JOIN taken USING (neighborhoods_analysis_boundaries, service_categories, week_end_date)
    GROUP BY ALL
)
SELECT *, lag(requests) OVER (PARTITION BY neighborhoods_analysis_boundaries, service_categories
                              ORDER BY week_end_date) AS previous_requests,
       requests - previous_requests AS change, change / nullif(previous_requests, 0) AS change_ratio
FROM counts
