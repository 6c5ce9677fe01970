-- The tracts that each saved view clicked, with the neighborhoods they are stored under.
SELECT DISTINCT selection_id, object_id, p.tractce, neighborhoods_analysis_boundaries
FROM map_selections s
JOIN map_positions p ON p.category = s.category AND by_tract = (area_level = 'tractce')
                    AND list_contains(object_ids, object_id)
JOIN choice_cells c ON c.category = s.category AND c.tractce = p.tractce
