-- Every point that occurs in any table, with each outline that it is inside.
WITH points AS (
    SELECT lat, long FROM request_warehouse UNION SELECT lat, long FROM request_lake
    UNION SELECT lat, long FROM address_points UNION SELECT lat, long FROM typed_records
), boxes AS (
    SELECT source_table, boundary_id, min(x1) AS west, max(x1) AS east, min(y1) AS south,
           max(y1) AS north
    FROM boundary_edges
    GROUP BY ALL
), candidates AS MATERIALIZED (
    SELECT * FROM points JOIN boxes ON lat BETWEEN south AND north AND long BETWEEN west AND east
), rays AS (
    SELECT *, CASE WHEN lat = y2 THEN x2 ELSE x1 + (lat - y1) / (y2 - y1) * (x2 - x1) END
               AS meets_at
    FROM candidates JOIN boundary_edges USING (source_table, boundary_id)
    WHERE lat BETWEEN least(y1, y2) AND greatest(y1, y2)
)
SELECT source_table, boundary_id, lat, long
FROM rays
GROUP BY ALL
HAVING count_if((y1 > lat) <> (y2 > lat) AND meets_at > long) % 2 = 1
   AND NOT bool_or(if(y1 = y2, long BETWEEN least(x1, x2) AND greatest(x1, x2), meets_at = long))
