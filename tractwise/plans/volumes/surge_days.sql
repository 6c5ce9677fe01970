SELECT neighborhoods_analysis_boundaries, requested_date, requests,
       list_avg(earlier) AS baseline_mean, list_stddev_pop(earlier) AS baseline_sd
FROM (SELECT *, list(requests) OVER (PARTITION BY neighborhoods_analysis_boundaries
                                     ORDER BY requested_date
                                     ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS earlier,
             list_sum(earlier) AS total, 28 * requests - total AS excess
      FROM neighborhood_days)
WHERE len(earlier) = 28 AND requests >= 3 AND excess > 0
  AND excess * excess > 9 * (28 * list_sum([n * n FOR n IN earlier]) - total * total)
