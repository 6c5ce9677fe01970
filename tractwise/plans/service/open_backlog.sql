SELECT agency_categories, c.requested_date AS calendar_date,
       count(*) FILTER (r.requested_date = c.requested_date) AS opened,
       count(*) FILTER (close_time::DATE = c.requested_date) AS closed,
       count(*) FILTER (r.requested_date <= c.requested_date
                        AND (close_time::DATE > c.requested_date) IS NOT FALSE) AS open_at_end
FROM current_requests r, calendar c
WHERE r.requested_date IS NOT NULL
GROUP BY ALL
