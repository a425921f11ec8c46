WITH landed AS (
    SELECT unnest(json_extract(body, '$[*]')) AS e
    FROM vendor_payloads
    WHERE endpoint = 'listings' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
symbols AS (
    SELECT code, name, type, 0 AS priority FROM listings
    UNION ALL
    SELECT e ->> 'Code', e ->> 'Name', e ->> 'Type', 1 FROM landed
),
kept AS (
    SELECT regexp_replace(regexp_replace(upper(trim(code)), '\.(AX|ASX|AU)$', ''), '[^A-Z0-9]', '', 'g') AS ticker,
           name, type, priority
    FROM symbols
    WHERE type IS NOT NULL AND lower(trim(type)) IN ('common stock', 'etf', 'fund', 'reit', 'cefs')
)
SELECT ticker, name, type FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY priority, name NULLS LAST, type NULLS LAST) AS pick
    FROM kept WHERE ticker IS NOT NULL AND ticker <> ''
) WHERE pick = 1
