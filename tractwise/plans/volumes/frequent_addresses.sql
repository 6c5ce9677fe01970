SELECT address, count(*) AS approx_requests, (sum(count(*)) OVER ())::BIGINT AS total_requests
FROM current_requests
WHERE NOT contains(lower(address), 'specific address')
GROUP BY address
QUALIFY 500 * approx_requests > total_requests
