SELECT * EXCLUDE (fetched_at) FROM page_records
