SELECT strftime(time_cursor, '%Y-%m-%dT%H:%M:%S') AS time_cursor, id_cursor,
       (SELECT count(*) FROM pending_rows) AS pending_rows,
       (SELECT count(DISTINCT service_request_id) FROM pending_rows) AS pending_requests
FROM cursors
