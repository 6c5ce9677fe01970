WITH counts AS (
    SELECT column_name, value, count(*) AS times
    FROM (SELECT COLUMNS(*)::VARCHAR
          FROM (SELECT * REPLACE (if(lat = 0, 0, lat) AS lat, if(long = 0, 0, long) AS long)
                FROM warehouse_rows))
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
), columns AS (
    SELECT column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE request_warehouse)
)
SELECT column_name, row_count, (row_count - coalesce(sum(times), 0))::BIGINT AS null_count,
       count(value) AS distinct_count,
       if(is_text, coalesce(max(times) FILTER (value = ''), 0), NULL) AS empty_count,
       if(is_text, max(length(value)), NULL)::INT AS max_length,
       if(is_text, first(value ORDER BY times DESC, value), NULL) AS top_value,
       if(is_text, max(times), NULL) AS top_count
FROM columns LEFT JOIN counts USING (column_name),
     (SELECT count(*) AS row_count FROM warehouse_rows)
GROUP BY column_name, is_text, row_count
