SELECT service_request_id, fetched_at, lat, long, tractce, name, neighborhoods_analysis_boundaries
FROM typed_feed LEFT JOIN tract_of_point USING (lat, long)
