WITH days AS (
    SELECT service_categories, requested_date,
           count(DISTINCT (agency_categories, service_request_id)) AS requests
    FROM staged
    WHERE requested_date IS NOT NULL
    GROUP BY ALL
), means AS (
    SELECT service_categories,
           isodow(requested_date) || ' - ' || dayname(requested_date) AS map_index,
           sum(requests) / count(*) AS mean
    FROM days
    GROUP BY ALL
), scores AS (
    SELECT *, if(min(mean) OVER week = max(mean) OVER week, 0,
                 (mean - avg(mean) OVER week) / stddev_pop(mean) OVER week) AS z
    FROM means
    WINDOW week AS (PARTITION BY service_categories)
)
SELECT map_index,
       max(z) FILTER (service_categories = 'health_related') AS health_related,
       max(z) FILTER (service_categories = 'homeless_related') AS homeless_related,
       max(z) FILTER (service_categories = 'other') AS other,
       max(z) FILTER (service_categories = 'weather_related') AS weather_related
FROM scores
GROUP BY ALL
