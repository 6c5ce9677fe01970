SELECT row_number() OVER (ORDER BY service_request_id, landed_at) AS row_num,
       (row_num - 1) // 1000 AS batch_no, service_request_id, landed_at
FROM pending_rows
