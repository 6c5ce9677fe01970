SELECT page_records.* EXCLUDE (fetched_at)
FROM page_records, cursors
WHERE time_cursor IS NULL
   OR try_cast(requested_datetime AS TIMESTAMP) >= time_cursor AND regexp_full_match(
          requested_datetime, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
