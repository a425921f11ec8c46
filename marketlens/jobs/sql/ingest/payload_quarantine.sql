SELECT payload_id, symbol, endpoint, fetched_at, 'unparseable body' AS reason
FROM vendor_payloads
WHERE http_status = 200
  AND NOT (CASE WHEN json_valid(body) THEN json_type(body) IN ('ARRAY', 'OBJECT') ELSE false END)
