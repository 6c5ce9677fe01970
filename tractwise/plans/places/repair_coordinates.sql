SELECT service_request_id, updated_datetime, w.address, coalesce(p.lat, w.lat) AS lat,
       coalesce(p.long, w.long) AS long, p.lat IS NOT NULL AS repaired
FROM warehouse_rows w LEFT JOIN repair_positions p
  ON p.address = if(abs(w.lat) < 1, w.address, NULL)
