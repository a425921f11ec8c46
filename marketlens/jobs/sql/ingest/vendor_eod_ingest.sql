WITH items AS (
    SELECT payload_id, symbol, fetched_at, unnest(json_extract(body, '$[*]')) AS e
    FROM vendor_payloads
    WHERE endpoint = 'eod' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
fields AS (
    SELECT payload_id, symbol, fetched_at,
           CAST(try_strptime(substring(trim(coalesce(e ->> 'date', e ->> 'Date')), 1, 10), '%Y-%m-%d') AS DATE) AS date,
           TRY_CAST(coalesce(e ->> 'open', e ->> 'Open') AS DOUBLE) AS open,
           TRY_CAST(coalesce(e ->> 'high', e ->> 'High') AS DOUBLE) AS high,
           TRY_CAST(coalesce(e ->> 'low', e ->> 'Low') AS DOUBLE) AS low,
           TRY_CAST(coalesce(e ->> 'close', e ->> 'Close') AS DOUBLE) AS close,
           TRY_CAST(coalesce(e ->> 'adjusted_close', e ->> 'AdjustedClose') AS DOUBLE) AS adj,
           TRY_CAST(coalesce(e ->> 'volume', e ->> 'Volume') AS DOUBLE) AS volume
    FROM items
),
finite AS (
    SELECT payload_id, symbol, fetched_at, date,
           CASE WHEN isfinite(open) THEN open END AS open, CASE WHEN isfinite(high) THEN high END AS high,
           CASE WHEN isfinite(low) THEN low END AS low, CASE WHEN isfinite(close) THEN close END AS close,
           CASE WHEN isfinite(adj) THEN adj END AS adj, CASE WHEN isfinite(volume) THEN volume END AS volume
    FROM fields WHERE date IS NOT NULL
)
SELECT symbol, date, open, high, low, close, coalesce(adj, close) AS adjusted_close, volume, payload_id FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC NULLS LAST, payload_id DESC) AS pick
    FROM finite
) WHERE pick = 1
