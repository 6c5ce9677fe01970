SELECT service_request_id, requested_datetime, updated_datetime, requested_date, day_of_week,
       week_end_date, month_end_date, service_categories, agency_categories, status_description,
       status_notes, agency_responsible, service_name, service_subtype, service_details,
       supervisor_district, neighborhoods_sffind_boundaries, police_district, source, tractce, name,
       neighborhoods_analysis_boundaries, lat, long
FROM staged
