WITH unmatched AS (
    SELECT 'service_name' AS applies_to, service_name AS value, service_request_id
    FROM staged WHERE service_categories = 'other'
    UNION
    SELECT 'agency_responsible', agency_responsible, service_request_id
    FROM staged WHERE agency_categories = 'other'
), counts AS (
    SELECT applies_to, value, count(*) AS requests,
           regexp_replace(trim(upper(value), ' '), ' +', ' ', 'g') AS tidy
    FROM unmatched
    WHERE value IS NOT NULL
    GROUP BY ALL
), rules AS (
    SELECT *, regexp_replace(trim(upper(match_text), ' '), ' +', ' ', 'g') AS tidy
    FROM category_rules
)
SELECT c.applies_to, value, requests, arg_min(category, rule_id) AS likely_category
FROM counts c LEFT JOIN rules r
  ON c.applies_to = r.applies_to
 AND if(c.applies_to = 'service_name', c.tidy = r.tidy, starts_with(c.tidy, r.tidy))
GROUP BY ALL
