-- Where the two loads stand.
SELECT (SELECT date_trunc('second', max(requested_datetime)) FROM request_lake) AS time_cursor,
       (SELECT max(service_request_id) FROM request_warehouse) AS id_cursor
