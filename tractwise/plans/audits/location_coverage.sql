SELECT last_day(requested_datetime) AS month_end_date, source,
       CASE WHEN f.lat IS NULL THEN 'no_coordinates'
            WHEN abs(f.lat) >= 1 THEN 'given'
            WHEN regexp_matches(lower(f.address), 'intersection|specific address') IS NOT FALSE
                THEN 'skipped'
            WHEN p.lat IS NOT NULL THEN 'repaired'
            ELSE 'unresolved' END AS outcome,
       count(*) AS records, count(t.lat) AS in_tract
FROM typed_feed f
LEFT JOIN repair_positions p ON p.address = if(abs(f.lat) < 1, f.address, NULL)
LEFT JOIN (SELECT DISTINCT lat, long FROM tract_of_point) t
       ON t.lat = coalesce(p.lat, f.lat) AND t.long = coalesce(p.long, f.long)
GROUP BY ALL
