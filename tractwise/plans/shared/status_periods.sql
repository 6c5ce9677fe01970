-- Each request's periods of equal status and agency, from the lake and the feed.
WITH states AS (
    SELECT DISTINCT ON (service_request_id, updated_datetime)
           service_request_id, updated_datetime, status_description, agency_responsible
    FROM (FROM request_lake UNION ALL BY NAME FROM typed_feed)
    WHERE updated_datetime IS NOT NULL
    ORDER BY status_description DESC, agency_responsible DESC
), changes AS (
    SELECT * FROM states
    WINDOW history AS (PARTITION BY service_request_id ORDER BY updated_datetime)
    QUALIFY row_number() OVER history = 1
         OR lag(status_description) OVER history IS DISTINCT FROM status_description
         OR lag(agency_responsible) OVER history IS DISTINCT FROM agency_responsible
)
SELECT service_request_id, (row_number() OVER history)::INT AS version, status_description,
       agency_responsible, updated_datetime AS valid_from,
       lead(updated_datetime) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY service_request_id ORDER BY updated_datetime)
