-- The well-formed records with their types.
SELECT * EXCLUDE (bad_id, bad_time, bad_coordinate, is_malformed) REPLACE (
    try_cast(service_request_id AS BIGINT) AS service_request_id,
    try_cast(requested_datetime AS TIMESTAMP) AS requested_datetime,
    try_cast(updated_datetime AS TIMESTAMP) AS updated_datetime,
    try_cast(nullif(lat, 'NaN') AS DOUBLE) AS lat,
    try_cast(nullif(long, 'NaN') AS DOUBLE) AS long)
FROM checked_records
WHERE NOT is_malformed
