SELECT neighborhoods_analysis_boundaries, month(requested_date)::INT AS month,
       isodow(requested_date)::INT AS dow_index, day_of_week,
       count(DISTINCT requested_date) AS days,
       sum(daily_requests)::BIGINT AS sum_requests,
       sum(daily_requests) / count(DISTINCT requested_date) AS mean_requests
FROM cells
WHERE requested_date IS NOT NULL AND neighborhoods_analysis_boundaries IS NOT NULL
GROUP BY ALL
