SELECT category, tractce, sum(daily_requests)::BIGINT AS sum_requests, tractce AS id, tract_int,
       object_id
FROM choice_cells LEFT JOIN (FROM map_positions WHERE by_tract) USING (category, tractce)
WHERE tract_int IS NOT NULL
GROUP BY ALL
