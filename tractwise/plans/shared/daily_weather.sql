-- Each date's last observation, and its last forecast from before the date began.
SELECT DISTINCT ON (kind, weather_date) * REPLACE (
    if(isnan(temperature_c), NULL, temperature_c) AS temperature_c,
    if(isnan(precipitation_mm), NULL, precipitation_mm) AS precipitation_mm,
    if(isnan(sun_hours), NULL, sun_hours) AS sun_hours,
    if(isnan(daylight_hours), NULL, daylight_hours) AS daylight_hours)
FROM weather_reports
WHERE kind = 'observed' OR issued_at < weather_date
ORDER BY issued_at DESC, report_id DESC
