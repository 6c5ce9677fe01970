-- The entries of the address lookup that have a real position.
SELECT * FROM address_points
WHERE isfinite(lat + long) AND abs(lat) BETWEEN 1 AND 90 AND abs(long) <= 180
