-- The feed columns of those records, as text.
SELECT page_id, record_no, fetched_at, unnest(json_transform(record, '{
    "service_request_id": "VARCHAR", "requested_datetime": "VARCHAR", "closed_date": "VARCHAR",
    "updated_datetime": "VARCHAR", "status_description": "VARCHAR", "status_notes": "VARCHAR",
    "agency_responsible": "VARCHAR", "service_name": "VARCHAR", "service_subtype": "VARCHAR",
    "service_details": "VARCHAR", "address": "VARCHAR", "street": "VARCHAR",
    "supervisor_district": "VARCHAR", "neighborhoods_sffind_boundaries": "VARCHAR",
    "police_district": "VARCHAR", "point": "VARCHAR", "source": "VARCHAR", "bos_2012": "VARCHAR",
    "media_url": "VARCHAR", "lat": "VARCHAR", "long": "VARCHAR"}'))
FROM page_objects
