-- Every warehouse row with its calendar and category columns.
SELECT w.*, requested_datetime::DATE AS requested_date, dayname(requested_date) AS day_of_week,
       requested_date + (7 - isodow(requested_date))::INT AS week_end_date,
       last_day(requested_date) AS month_end_date, service_categories, agency_categories
FROM warehouse_rows w JOIN categorized
  ON service_name IS NOT DISTINCT FROM of_service
 AND agency_responsible IS NOT DISTINCT FROM of_agency
