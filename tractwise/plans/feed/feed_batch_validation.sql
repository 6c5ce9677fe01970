SELECT fetched_at, count(*) AS records, count(*) FILTER (bad_id) AS bad_ids,
       count(*) FILTER (bad_time) AS bad_times, count(*) FILTER (bad_coordinate) AS bad_coordinates,
       count(*) FILTER (is_malformed) AS malformed, NOT bool_or(is_malformed) AS accepted
FROM checked_records
WHERE origin = 'feed'
GROUP BY ALL
