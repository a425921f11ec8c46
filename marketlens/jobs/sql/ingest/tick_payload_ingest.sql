WITH items AS (
    SELECT payload_id, symbol, unnest(json_extract(body, '$[*]')) AS e
    FROM vendor_payloads
    WHERE endpoint = 'ticks' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
)
SELECT payload_id, symbol, to_timestamp(TRY_CAST(e ->> 'timestamp' AS BIGINT)) AS ts,
       CASE WHEN isfinite(TRY_CAST(e ->> 'price' AS DOUBLE)) THEN TRY_CAST(e ->> 'price' AS DOUBLE) END AS price,
       TRY_CAST(e ->> 'shares' AS BIGINT) AS shares, e ->> 'mkt' AS mkt
FROM items
WHERE TRY_CAST(e ->> 'timestamp' AS BIGINT) IS NOT NULL
