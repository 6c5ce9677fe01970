SELECT * EXCLUDE (facts) FROM landable_records WHERE facts.origin = 'feed'
