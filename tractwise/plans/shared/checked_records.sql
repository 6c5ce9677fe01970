-- The fetched records and the records of the pages, with what is wrong with each.
SELECT *, regexp_full_match(service_request_id, '\d{1,18}') IS NOT TRUE AS bad_id,
       len([t FOR t IN [requested_datetime, updated_datetime]
            IF NOT regexp_full_match(t,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
               OR t LIKE '0000%' OR t IS NOT NULL AND try_cast(t AS TIMESTAMP) IS NULL]) > 0
           AS bad_time,
       len([c FOR c IN [lat, long] IF NOT regexp_full_match(c, 'NaN|-?\d+(\.\d+)?')]) > 0
           AS bad_coordinate,
       bad_id OR bad_time OR bad_coordinate AS is_malformed
FROM (SELECT 'feed' AS origin, * FROM request_feed
      UNION ALL BY NAME
      SELECT 'pages' AS origin, * EXCLUDE (page_id, record_no) FROM page_records)
