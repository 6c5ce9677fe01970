SELECT floor(lat * 128)::INT AS cell_y, floor(long * 128)::INT AS cell_x, count(*) AS requests,
       count(*) FILTER (tracts IS NULL) AS in_no_tract, count(*) FILTER (tracts > 1) AS in_several
FROM current_requests
LEFT JOIN (SELECT lat, long, count(*) AS tracts FROM tract_of_point GROUP BY ALL) USING (lat, long)
WHERE is_located
GROUP BY ALL
HAVING in_no_tract + in_several > 0
