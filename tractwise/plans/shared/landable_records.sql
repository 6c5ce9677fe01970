-- Well-formed records, repaired and tagged, with the facts that decide whether a load takes them.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY r) = 1 AS is_first_copy
    FROM (SELECT * EXCLUDE (fetched_at) FROM typed_records) r
), repaired AS (
    SELECT r.* REPLACE (coalesce(p.lat, r.lat) AS lat, coalesce(p.long, r.long) AS long)
    FROM numbered r LEFT JOIN repair_positions p ON p.address = if(abs(r.lat) < 1, r.address, NULL)
)
SELECT * EXCLUDE (origin, is_first_copy, time_cursor, id_cursor),
       {'origin': origin,
        'is_first_copy': is_first_copy,
        'is_recent': time_cursor IS NULL OR requested_datetime >= time_cursor,
        'is_unknown': service_request_id NOT IN (SELECT service_request_id FROM request_lake)}
            AS facts
FROM repaired LEFT JOIN tract_of_point USING (lat, long), cursors
