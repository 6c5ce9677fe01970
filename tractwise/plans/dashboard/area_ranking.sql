SELECT *, row_number() OVER (ranking ORDER BY sum_requests DESC, area) AS position,
       max(sum_requests) OVER ranking AS max_requests
FROM (SELECT category, area_level, area, sum(daily_requests)::BIGINT AS sum_requests
      FROM choice_cells UNPIVOT (area FOR area_level IN (tractce,
               neighborhoods_analysis_boundaries))
      GROUP BY ALL)
WINDOW ranking AS (PARTITION BY category, area_level)
