SELECT category, tractce, name, neighborhoods_analysis_boundaries, tract_requests,
       (SELECT sum(daily_requests)::BIGINT FROM choice_cells c
        WHERE c.category = t.category
          AND c.neighborhoods_analysis_boundaries = b.neighborhoods_analysis_boundaries)
           AS neighborhood_requests,
       tractce IN (SELECT boundary_id FROM boundary_rings WHERE source_table = 'tract_boundaries')
           AS usable
FROM tract_boundaries b
JOIN (SELECT category, tractce, sum(daily_requests)::BIGINT AS tract_requests
      FROM choice_cells GROUP BY ALL) t USING (tractce)
