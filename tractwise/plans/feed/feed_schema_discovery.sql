WITH fields AS (
    SELECT DISTINCT ON (page_id, record_no, key) key, fetched_at,
           CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN type = 'VARCHAR' THEN 'string'
                ELSE lower(type) END AS kind
    FROM page_objects, json_each(record)
    ORDER BY id DESC
)
SELECT key AS column_name, count(*) AS records, count(*) FILTER (kind = 'null') AS null_values,
       coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind) FILTER (kind <> 'null'), '') AS kinds,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, contains(key, '@') AS dropped,
       key <> 'fetched_at' AND key IN (SELECT d.column_name FROM (DESCRIBE request_feed) d)
           AS declared
FROM fields
GROUP BY key
