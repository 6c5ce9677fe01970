WITH unnamed AS (
    SELECT service_request_id, lat, long FROM current_requests
    WHERE is_located AND contains(lower(address), 'specific address') IS NOT FALSE
), near AS (
    SELECT service_request_id, point_id, address AS nearest_address,
           2 * 6371000 * asin(sqrt(least(1, sin(radians(p.lat - r.lat) / 2) ^ 2
               + cos(radians(r.lat)) * cos(radians(p.lat))
                 * sin(radians(p.long - r.long) / 2) ^ 2)))
               AS distance_m
    FROM unnamed r JOIN located_points p ON p.lat BETWEEN r.lat - 0.002 AND r.lat + 0.002
    WHERE NOT contains(lower(address), 'specific address') AND distance_m <= 200
)
SELECT DISTINCT ON (service_request_id) service_request_id, point_id, nearest_address, distance_m
FROM unnamed LEFT JOIN near USING (service_request_id)
ORDER BY distance_m, point_id
