SELECT a.agency_responsible AS from_agency, b.agency_responsible AS to_agency, count(*) AS handoffs,
       count(DISTINCT a.service_request_id) AS requests
FROM status_periods a
JOIN status_periods b ON a.service_request_id = b.service_request_id AND b.version = a.version + 1
WHERE a.agency_responsible IS DISTINCT FROM b.agency_responsible
GROUP BY ALL
