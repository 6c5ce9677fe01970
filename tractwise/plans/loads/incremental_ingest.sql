SELECT * EXCLUDE (facts)
FROM landable_records
WHERE facts.origin = 'pages' AND facts.is_recent AND facts.is_unknown
