WITH RECURSIVE dense AS (
    SELECT floor(lat * 128)::INT AS cell_y, floor(long * 128)::INT AS cell_x, count(*) AS requests
    FROM current_requests
    WHERE is_located
    GROUP BY cell_y, cell_x
    QUALIFY requests * count(*) OVER () >= 2 * sum(requests) OVER ()
), reached AS (
    SELECT cell_y, cell_x, [cell_y, cell_x] AS origin FROM dense
    UNION
    SELECT d.cell_y, d.cell_x, origin
    FROM reached r JOIN dense d ON abs(d.cell_y - r.cell_y) <= 1 AND abs(d.cell_x - r.cell_x) <= 1
    WHERE origin < [d.cell_y, d.cell_x]
)
SELECT cell_y, cell_x, requests, region[1] AS region_y, region[2] AS region_x,
       count(*) OVER (PARTITION BY region) AS region_cells,
       (sum(requests) OVER (PARTITION BY region))::BIGINT AS region_requests
FROM dense JOIN (SELECT cell_y, cell_x, min(origin) AS region FROM reached GROUP BY ALL)
    USING (cell_y, cell_x)
