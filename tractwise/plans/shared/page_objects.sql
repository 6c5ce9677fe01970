-- The records of every page that is a JSON array of objects.
SELECT page_id, fetched_at, generate_subscripts(items, 1)::INT AS record_no, unnest(items) AS record
FROM (SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS items
      FROM feed_pages)
WHERE list_bool_and([coalesce(json_type(item) = 'OBJECT', false) FOR item IN items])
