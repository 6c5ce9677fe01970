-- The mart's cells under every category choice, with the value of a numeric tract code.
SELECT *, CASE WHEN regexp_full_match(tractce, '\d{1,18}') THEN tractce::BIGINT END AS tract_int
FROM (SELECT 'all' AS category, * FROM cells UNION SELECT service_categories, * FROM cells)
