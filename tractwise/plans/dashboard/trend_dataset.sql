WITH totals AS (
    SELECT category, trend_slice, slice_value, requested_date,
           sum(daily_requests)::BIGINT AS agg_value
    FROM choice_cells UNPIVOT (slice_value FOR trend_slice IN (
        agency_categories, neighborhoods_analysis_boundaries, service_categories))
    WHERE requested_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       if(row_number() OVER series >= 7, avg(agg_value) OVER (series ROWS 6 PRECEDING), NULL)
           AS agg_value_ma_7,
       if(row_number() OVER series >= 30, avg(agg_value) OVER (series ROWS 29 PRECEDING), NULL)
           AS agg_value_ma_30
FROM totals
WINDOW series AS (PARTITION BY category, trend_slice, slice_value ORDER BY requested_date)
