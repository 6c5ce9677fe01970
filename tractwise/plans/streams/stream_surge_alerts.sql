WITH history AS (
    SELECT neighborhoods_analysis_boundaries, isodow(requested_date) AS weekday,
           sum(requests) AS total, count(*) AS days
    FROM neighborhood_days
    GROUP BY ALL
), counts AS (
    SELECT neighborhoods_analysis_boundaries, requested_datetime::DATE AS requested_date,
           isodow(requested_datetime) AS weekday, count(DISTINCT service_request_id) AS requests
    FROM request_lake
    WHERE neighborhoods_analysis_boundaries IS NOT NULL AND requested_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT neighborhoods_analysis_boundaries, requested_date, requests,
       coalesce(total / days, 0) AS usual
FROM counts LEFT JOIN history USING (neighborhoods_analysis_boundaries, weekday)
WHERE requests >= 3 AND (requests * days > 2 * total) IS NOT FALSE
