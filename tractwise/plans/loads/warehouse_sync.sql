SELECT DISTINCT * EXCLUDE (landed_at) FROM pending_rows
