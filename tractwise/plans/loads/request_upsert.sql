WITH sides AS (
    SELECT DISTINCT ON (is_change, service_request_id) *
    FROM (SELECT false AS is_change, * FROM request_warehouse
          UNION ALL BY NAME SELECT true AS is_change, * FROM typed_feed)
    ORDER BY updated_datetime DESC, requested_datetime DESC, closed_date DESC,
             status_description DESC, status_notes DESC, agency_responsible DESC, service_name DESC
)
SELECT service_request_id, requested_datetime, updated_datetime, closed_date, status_description,
       status_notes, agency_responsible, service_name,
       CASE WHEN NOT is_change THEN 'kept'
            WHEN count(*) OVER (PARTITION BY service_request_id) = 1 THEN 'inserted'
            ELSE 'updated' END AS action
FROM sides
QUALIFY row_number() OVER (PARTITION BY service_request_id ORDER BY updated_datetime DESC,
    is_change) = 1
