WITH items AS (
    SELECT payload_id, symbol,
           unnest(CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
                       WHEN json_type(body) = 'OBJECT' THEN json_extract(body, '$.earnings[*]') END) AS e
    FROM vendor_payloads
    WHERE endpoint = 'earnings' AND http_status = 200 AND json_valid(body)
)
SELECT payload_id, symbol, e ->> 'code' AS code,
       CAST(try_strptime(substring(trim(e ->> 'report_date'), 1, 10), '%Y-%m-%d') AS DATE) AS report_date,
       CAST(try_strptime(substring(trim(e ->> 'date'), 1, 10), '%Y-%m-%d') AS DATE) AS period_date,
       CASE WHEN isfinite(TRY_CAST(e ->> 'actual' AS DOUBLE)) THEN TRY_CAST(e ->> 'actual' AS DOUBLE) END AS actual,
       CASE WHEN isfinite(TRY_CAST(e ->> 'estimate' AS DOUBLE)) THEN TRY_CAST(e ->> 'estimate' AS DOUBLE) END AS estimate
FROM items
