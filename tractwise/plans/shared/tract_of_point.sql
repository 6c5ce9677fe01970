-- The tracts that each point is inside.
SELECT lat, long, tractce, name, neighborhoods_analysis_boundaries
FROM containment JOIN tract_boundaries ON source_table = 'tract_boundaries'
         AND boundary_id = tractce
