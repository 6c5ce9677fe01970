SELECT w.tractce AS stored_tractce, t.tractce AS current_tractce, count(*) AS row_count,
       count(DISTINCT service_request_id) AS requests, w.tractce IS DISTINCT FROM t.tractce AS moved
FROM request_warehouse w LEFT JOIN tract_of_point t USING (lat, long)
GROUP BY ALL
