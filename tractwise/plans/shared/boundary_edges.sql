-- One edge from every position to the next one in its ring.
SELECT source_table, boundary_id, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
FROM (SELECT source_table, boundary_id, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b
      FROM boundary_rings)
