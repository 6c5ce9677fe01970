WITH landed AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM lake_rows),
     held AS (SELECT DISTINCT * FROM warehouse_rows),
     counts AS (
         SELECT service_request_id, count(*) FILTER (side = 'lake') AS lake_versions,
                count(*) FILTER (side = 'warehouse') AS warehouse_versions,
                count(*) FILTER (side = 'missing') AS missing_versions
         FROM (SELECT 'lake' AS side, * FROM landed
               UNION ALL SELECT 'warehouse', * FROM held
               UNION ALL SELECT 'missing', * FROM (FROM landed EXCEPT FROM held))
         GROUP BY ALL
     )
SELECT service_request_id,
       CASE WHEN warehouse_versions > 0 THEN 'incomplete'
            WHEN id_cursor IS NULL OR service_request_id > id_cursor THEN 'pending'
            ELSE 'skipped' END AS finding,
       lake_versions, warehouse_versions, missing_versions
FROM counts, cursors
WHERE missing_versions > 0
