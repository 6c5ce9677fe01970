SELECT neighborhood_days.*, lag(requests) OVER series AS lag_1,
       lag(requests, 7) OVER series AS lag_7,
       if(row_number() OVER series > 28,
          avg(requests) OVER (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING), NULL) AS mean_28,
       isodow(requested_date)::INT AS dow_index, month(requested_date)::INT AS month,
       temperature_c, precipitation_mm, sun_hours, daylight_hours
FROM neighborhood_days LEFT JOIN daily_weather ON kind = 'forecast'
         AND weather_date = requested_date
WINDOW series AS (PARTITION BY neighborhoods_analysis_boundaries ORDER BY requested_date)
