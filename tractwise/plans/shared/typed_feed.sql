-- The well-formed fetched records.
SELECT * EXCLUDE (origin) FROM typed_records WHERE origin = 'feed'
