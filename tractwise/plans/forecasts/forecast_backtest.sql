WITH errors AS (
    SELECT neighborhoods_analysis_boundaries,
           (lag(requests, 7) OVER series - requests)::DOUBLE AS last_week,
           (lag(requests, 7) OVER series + lag(requests, 14) OVER series + lag(requests, 21)
               OVER series
            + lag(requests, 28) OVER series) / 4 - requests AS four_week_mean
    FROM neighborhood_days
    WINDOW series AS (PARTITION BY neighborhoods_analysis_boundaries ORDER BY requested_date)
    QUALIFY row_number() OVER series > 28
)
SELECT neighborhoods_analysis_boundaries, method, count(*) AS days, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse, avg(miss) AS bias
FROM errors UNPIVOT (miss FOR method IN (last_week, four_week_mean))
GROUP BY ALL
