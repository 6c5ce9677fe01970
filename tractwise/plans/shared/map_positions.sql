-- The number of each tract on the map of every category choice and area level.
WITH shown AS (
    SELECT DISTINCT category, tractce, tract_int, b.neighborhoods_analysis_boundaries
    FROM choice_cells JOIN tract_boundaries b USING (tractce)
    WHERE tract_int IS NOT NULL
), maps AS (
    SELECT true AS by_tract, * FROM shown
    UNION ALL
    SELECT false, * FROM shown SEMI JOIN (FROM choice_cells WHERE tract_int IS NOT NULL)
        USING (category, neighborhoods_analysis_boundaries)
)
SELECT category, by_tract, tractce,
       (row_number() OVER (PARTITION BY category, by_tract ORDER BY tract_int,
           tractce) - 1)::VARCHAR
           AS object_id
FROM maps
