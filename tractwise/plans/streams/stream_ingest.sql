SELECT * EXCLUDE (facts)
FROM landable_records
WHERE facts.origin = 'pages' AND facts.is_first_copy AND facts.is_unknown
