SELECT row_number() OVER (ORDER BY service_request_id, updated_datetime NULLS FIRST,
                                   requested_datetime NULLS FIRST, status_description NULLS FIRST,
                                   service_name NULLS FIRST) AS position,
       service_request_id, updated_datetime, requested_datetime, status_description, service_name
FROM request_warehouse
QUALIFY position <= 40000
