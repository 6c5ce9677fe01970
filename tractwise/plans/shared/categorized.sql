-- The categories of every pair of service and agency that occurs.
SELECT service_name AS of_service, agency_responsible AS of_agency,
       coalesce((SELECT arg_min(category, rule_id) FROM category_rules
                 WHERE applies_to = 'service_name' AND match_text = service_name),
                'other') AS service_categories,
       coalesce((SELECT arg_min(category, rule_id) FROM category_rules
                 WHERE applies_to = 'agency_responsible'
                   AND starts_with(agency_responsible, match_text)), 'other') AS agency_categories
FROM (SELECT service_name, agency_responsible FROM request_warehouse
      UNION SELECT service_name, agency_responsible FROM request_lake
      UNION SELECT service_name, agency_responsible FROM request_feed)
