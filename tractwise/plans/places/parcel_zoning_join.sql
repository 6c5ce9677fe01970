SELECT service_request_id, lat, long, parcel_id, zoning
FROM warehouse_rows
LEFT JOIN (FROM containment JOIN zoning_parcels
           ON source_table = 'zoning_parcels' AND boundary_id = parcel_id::VARCHAR)
               USING (lat, long)
