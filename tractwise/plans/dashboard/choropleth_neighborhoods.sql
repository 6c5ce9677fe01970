SELECT DISTINCT category, tractce, neighborhoods_analysis_boundaries,
       sum(daily_requests) OVER (PARTITION BY category, neighborhoods_analysis_boundaries)::BIGINT
           AS sum_requests,
       neighborhoods_analysis_boundaries AS id, tract_int, object_id
FROM choice_cells LEFT JOIN (FROM map_positions WHERE NOT by_tract) USING (category, tractce)
QUALIFY tract_int IS NOT NULL AND neighborhoods_analysis_boundaries IS NOT NULL
