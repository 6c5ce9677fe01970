SELECT service_request_id, requested_datetime, updated_datetime, closed_date, status_description,
       status_notes, agency_responsible, service_name, count(*) OVER copies AS records,
       min(fetched_at) OVER copies AS first_fetched_at,
       max(fetched_at) OVER copies AS last_fetched_at
FROM typed_feed
WINDOW copies AS (PARTITION BY service_request_id)
QUALIFY 1 = row_number() OVER (
    copies ORDER BY updated_datetime DESC, requested_datetime DESC, closed_date DESC,
                    status_description DESC, status_notes DESC, agency_responsible DESC,
                    service_name DESC)
