WITH clicks AS (
    SELECT selection_id, list(tractce) AS tracts, list(neighborhoods_analysis_boundaries) AS around
    FROM clicked_tracts
    GROUP BY ALL
), totals AS (
    SELECT selection_id, window_size, requested_date, sum(daily_requests)::BIGINT AS agg_value,
           CASE trend_slice
               WHEN 'agency_categories' THEN agency_categories
               WHEN 'service_categories' THEN service_categories
               WHEN 'neighborhoods_analysis_boundaries' THEN neighborhoods_analysis_boundaries
           END AS slice_value
    FROM map_selections JOIN choice_cells USING (category) LEFT JOIN clicks USING (selection_id)
    WHERE tracts IS NULL OR if(area_level = 'tractce', list_contains(tracts, tractce),
                               list_contains(around, neighborhoods_analysis_boundaries))
    GROUP BY ALL
)
SELECT selection_id, slice_value, requested_date, agg_value,
       if(count(*) OVER recent = window_size, avg(agg_value) OVER recent, NULL) AS agg_value_ma
FROM totals
WHERE slice_value IS NOT NULL AND requested_date IS NOT NULL AND window_size >= 1
WINDOW recent AS (PARTITION BY selection_id, slice_value ORDER BY requested_date
                  ROWS window_size - 1 PRECEDING)
