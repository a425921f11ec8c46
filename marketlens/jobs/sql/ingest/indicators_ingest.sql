WITH items AS (
    SELECT payload_id, symbol, fetched_at, unnest(json_extract(body, '$.values[*]')) AS e
    FROM vendor_payloads
    WHERE endpoint = 'technical' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
rows_out AS (
    SELECT payload_id, symbol, fetched_at,
           CAST(try_strptime(substring(trim(e ->> 'date'), 1, 10), '%Y-%m-%d') AS DATE) AS date,
           CASE WHEN isfinite(TRY_CAST(e ->> 'rsi' AS DOUBLE)) THEN TRY_CAST(e ->> 'rsi' AS DOUBLE) END AS value
    FROM items
)
SELECT symbol, date, 'rsi' AS indicator, value FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC NULLS LAST, payload_id DESC) AS pick
    FROM rows_out WHERE date IS NOT NULL
) WHERE pick = 1
