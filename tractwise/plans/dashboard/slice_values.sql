WITH lists AS (
    SELECT list_name, slice_value
    FROM staged UNPIVOT INCLUDE NULLS (slice_value FOR list_name IN (
        service_categories, agency_categories, neighborhoods_analysis_boundaries, tractce))
    UNION SELECT 'category_picker', service_categories FROM staged
    UNION SELECT 'category_picker', 'all'
)
SELECT *,
       row_number() OVER (PARTITION BY list_name
                          ORDER BY list_name = 'category_picker' AND slice_value <> 'all',
                          slice_value)
           AS position,
       count(*) OVER (PARTITION BY list_name) AS cardinality
FROM lists
