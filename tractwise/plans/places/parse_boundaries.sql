WITH boundaries AS (
    SELECT 'tract_boundaries' AS source_table, tractce AS boundary_id FROM tract_boundaries
    UNION ALL SELECT 'area_layers', area_id::VARCHAR FROM area_layers
    UNION ALL SELECT 'zoning_parcels', parcel_id::VARCHAR FROM zoning_parcels
), sizes AS (
    SELECT source_table, boundary_id, geometry_type, count_if(NOT is_hole)::INT AS polygons,
           count_if(is_hole)::INT AS holes, sum(len(ring))::INT AS positions
    FROM boundary_rings
    GROUP BY ALL
)
SELECT source_table, boundary_id, polygons IS NOT NULL AS usable, geometry_type, polygons, holes,
       positions, min(x1) AS min_long, min(y1) AS min_lat, max(x1) AS max_long, max(y1) AS max_lat
FROM boundaries
LEFT JOIN sizes USING (source_table, boundary_id)
LEFT JOIN boundary_edges USING (source_table, boundary_id)
GROUP BY ALL
