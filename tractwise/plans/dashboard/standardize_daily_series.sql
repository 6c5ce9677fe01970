SELECT *, if(min(agg_value) OVER tract = max(agg_value) OVER tract, 0,
             (agg_value - avg(agg_value) OVER tract) / stddev_pop(agg_value) OVER tract) AS z_score
FROM (SELECT tractce, requested_date, sum(daily_requests)::BIGINT AS agg_value
      FROM cells
      WHERE tractce IS NOT NULL AND requested_date IS NOT NULL
      GROUP BY ALL)
WINDOW tract AS (PARTITION BY tractce)
