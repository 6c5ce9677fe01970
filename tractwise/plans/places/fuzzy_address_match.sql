WITH missed AS (
    SELECT DISTINCT address FROM request_warehouse ANTI JOIN repair_positions USING (address)
    WHERE abs(lat) < 1 AND NOT regexp_matches(lower(address), 'intersection|specific address')
), forms AS (
    SELECT address, regexp_replace(trim(upper(split_part(address, ',', 1)), ' '), ' +', ' ', 'g')
               AS plain,
           nullif(regexp_extract(plain, '^(\d+) ', 1), '') AS number,
           string_split(plain[len(number) + 2:], '') AS letters
    FROM (SELECT address FROM missed UNION SELECT address FROM located_points)
), pairs AS (
    -- levenshtein counts bytes, so each letter is first replaced by a single-byte one.
    SELECT m.address, point_id, p.address AS matched_address, lat, long,
           list_distinct(a.letters || b.letters) AS alphabet,
           levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN a.letters], ''),
                       array_to_string([chr(list_position(alphabet, c)) FOR c IN b.letters],
                           ''))::INT
               AS edits
    FROM missed m JOIN forms a ON a.address = m.address
    JOIN forms b ON a.number = b.number
    JOIN located_points p ON p.address = b.address
)
SELECT DISTINCT ON (address) address, point_id, matched_address, edits, lat, long
FROM missed LEFT JOIN (FROM pairs WHERE edits <= 2) USING (address)
ORDER BY edits, point_id
