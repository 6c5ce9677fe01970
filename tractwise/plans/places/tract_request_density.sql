WITH rings AS (
    SELECT boundary_id AS tractce, is_hole, [p[2] FOR p IN ring] AS lats,
           abs(list_sum([(e[1][1] - ring[1][1]) * (e[2][2] - ring[1][2])
                         - (e[2][1] - ring[1][1]) * (e[1][2] - ring[1][2])
                         FOR e IN list_zip(ring, ring[2:], true)])) / 2 AS square_degrees
    FROM boundary_rings
    WHERE source_table = 'tract_boundaries'
), areas AS (
    SELECT tractce, sum(if(is_hole, -1, 1) * square_degrees) * 111.195 ^ 2
                    * cos(radians((min(list_min(lats)) + max(list_max(lats))) / 2)) AS area_km2
    FROM rings
    GROUP BY ALL
), counts AS (
    SELECT t.tractce, count(*) AS inside
    FROM current_requests JOIN tract_of_point t USING (lat, long)
    GROUP BY ALL
)
SELECT tractce, coalesce(inside, 0) AS requests, area_km2,
       if(area_km2 > 0, requests / area_km2, NULL) AS requests_per_km2
FROM areas LEFT JOIN counts USING (tractce)
