SELECT service_request_id, landed_at, lat, long, layer, area_id, area_name
FROM lake_rows
CROSS JOIN (SELECT DISTINCT layer FROM area_layers)
LEFT JOIN (FROM containment JOIN area_layers
           ON source_table = 'area_layers' AND boundary_id = area_id::VARCHAR)
               USING (lat, long, layer)
