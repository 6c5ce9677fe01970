-- The position of every address that may be used for a repair.
SELECT DISTINCT ON (address) address, lat, long
FROM located_points
WHERE NOT regexp_matches(lower(address), 'intersection|specific address')
ORDER BY address, point_id
