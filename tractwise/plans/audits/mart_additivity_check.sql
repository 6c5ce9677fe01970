SELECT requested_date, count(*) AS requests, sum(total_cells)::BIGINT AS daily_total_sum,
       sum(geo_cells)::BIGINT AS daily_by_geo_sum,
       count(*) FILTER (geo_cells > 1) AS split_requests,
       requests = daily_total_sum AND requests = daily_by_geo_sum AS additive
FROM (SELECT requested_date, service_request_id,
             count(DISTINCT (service_categories, agency_categories)) AS total_cells,
             count(DISTINCT (service_categories, agency_categories, tractce,
                             neighborhoods_analysis_boundaries)) AS geo_cells
      FROM staged
      GROUP BY ALL)
GROUP BY requested_date
