WITH RECURSIVE reports AS (
    SELECT service_request_id AS id, service_name, requested_datetime AS time, requested_date,
           lat, long
    FROM current_requests
    WHERE is_located AND service_name IS NOT NULL AND requested_datetime IS NOT NULL
), links AS MATERIALIZED (
    SELECT a.id AS one, b.id AS other
    FROM (SELECT *, requested_date + unnest([-1, 0, 1]) AS near_date FROM reports) a
    JOIN reports b ON a.service_name = b.service_name AND near_date = b.requested_date
    WHERE b.time BETWEEN a.time - INTERVAL 24 HOUR AND a.time + INTERVAL 24 HOUR
      AND 2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ^ 2
          + cos(radians(a.lat)) * cos(radians(b.lat))
            * sin(radians(b.long - a.long) / 2) ^ 2))) <= 50
), reached AS (
    SELECT id, id AS origin FROM reports WHERE id NOT IN (SELECT one FROM links WHERE other < one)
    UNION
    SELECT other, origin FROM reached JOIN links ON one = id WHERE origin < other
)
SELECT id AS service_request_id, incident_id,
       count(*) OVER (PARTITION BY incident_id) AS incident_size,
       min(time) OVER (PARTITION BY incident_id) AS started_at
FROM reports JOIN (SELECT id, min(origin) AS incident_id FROM reached GROUP BY ALL) USING (id)
