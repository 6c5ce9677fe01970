-- Every ring of every usable outline, in all three boundary tables.
WITH boundaries AS (
    SELECT 'tract_boundaries' AS source_table, tractce AS boundary_id, the_geom
    FROM tract_boundaries
    UNION ALL SELECT 'area_layers', area_id::VARCHAR, the_geom FROM area_layers
    UNION ALL SELECT 'zoning_parcels', parcel_id::VARCHAR, the_geom FROM zoning_parcels
), parsed AS (
    SELECT source_table, boundary_id, document ->> 'type' AS geometry_type,
           CASE geometry_type
               WHEN 'Polygon' THEN [try_cast(document -> 'coordinates' AS DOUBLE[][][])]
               WHEN 'MultiPolygon' THEN try_cast(document -> 'coordinates' AS DOUBLE[][][][])
           END AS parts
    FROM (SELECT *, try_cast(the_geom AS JSON) AS document FROM boundaries)
), polygons AS (
    SELECT * EXCLUDE (parts), unnest(parts) AS rings
    FROM parsed
    WHERE list_bool_and([coalesce(len(part), 0) >= 1 FOR part IN parts])
      AND list_bool_and([coalesce(len(ring), 0) >= 4 FOR ring IN flatten(parts)])
      AND list_bool_and([coalesce(len(p) >= 2 AND list_count(p) = len(p), false)
                         FOR p IN flatten(flatten(parts))])
)
SELECT * EXCLUDE (rings), generate_subscripts(rings, 1) > 1 AS is_hole, unnest(rings) AS ring
FROM polygons
