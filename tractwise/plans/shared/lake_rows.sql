-- The lake with NaN read as null.
SELECT * REPLACE (if(isnan(lat), NULL, lat) AS lat, if(isnan(long), NULL, long) AS long)
FROM request_lake
