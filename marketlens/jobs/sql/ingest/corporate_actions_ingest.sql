WITH items AS (
    SELECT symbol, endpoint, unnest(json_extract(body, '$[*]')) AS e
    FROM vendor_payloads
    WHERE http_status = 200 AND endpoint IN ('splits', 'div') AND json_valid(body) AND json_type(body) = 'ARRAY'
),
rows_out AS (
    SELECT symbol,
           CASE WHEN endpoint = 'splits' THEN 'split' ELSE 'dividend' END AS kind,
           CASE WHEN endpoint = 'splits'
                THEN CAST(try_strptime(substring(trim(e ->> 'date'), 1, 10), '%Y-%m-%d') AS DATE)
                ELSE coalesce(CAST(try_strptime(substring(trim(e ->> 'date'), 1, 10), '%Y-%m-%d') AS DATE),
                              CAST(try_strptime(substring(trim(e ->> 'exDate'), 1, 10), '%Y-%m-%d') AS DATE)) END AS date,
           CASE WHEN endpoint = 'splits' THEN e ->> 'split' END AS ratio,
           CASE WHEN endpoint <> 'splits'
                THEN coalesce(CASE WHEN isfinite(TRY_CAST(e ->> 'value' AS DOUBLE)) THEN TRY_CAST(e ->> 'value' AS DOUBLE) END,
                              CASE WHEN isfinite(TRY_CAST(e ->> 'amount' AS DOUBLE)) THEN TRY_CAST(e ->> 'amount' AS DOUBLE) END)
           END AS amount
    FROM items
)
SELECT DISTINCT symbol, kind, date, ratio, amount FROM rows_out WHERE date IS NOT NULL
