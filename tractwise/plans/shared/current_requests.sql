-- The current copy of every request, with its close time and whether it has a real position.
SELECT *, isfinite(lat + long) AND abs(lat) BETWEEN 1 AND 90 AND abs(long) <= 180 AS is_located,
       CASE WHEN regexp_full_match(closed_date,
                                   '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                 AND try_cast(closed_date AS TIMESTAMP) >= requested_datetime
            THEN try_cast(closed_date AS TIMESTAMP) END AS close_time,
       date_diff('microsecond', requested_datetime, close_time) / 3.6e9 AS hours_to_close
FROM staged
QUALIFY 1 = row_number() OVER (
    PARTITION BY service_request_id
    ORDER BY updated_datetime DESC, requested_datetime DESC, closed_date DESC,
             status_description DESC, status_notes DESC, agency_responsible DESC, service_name DESC,
             service_subtype DESC, service_details DESC, address DESC, street DESC,
             supervisor_district DESC, neighborhoods_sffind_boundaries DESC, police_district DESC,
             point DESC, source DESC, bos_2012 DESC, media_url DESC, lat DESC, long DESC,
             tractce DESC, name DESC, neighborhoods_analysis_boundaries DESC)
