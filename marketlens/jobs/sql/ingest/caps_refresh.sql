WITH docs AS (
    SELECT regexp_replace(upper(trim(symbol)), '\.(AU|AX)$', '') AS ticker, fetched_at,
           CASE WHEN http_status = 200 AND json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
    FROM vendor_payloads WHERE endpoint = 'fundamentals'
),
fresh AS (
    SELECT ticker,
           coalesce(CASE WHEN isfinite(TRY_CAST(doc -> 'General' ->> 'MarketCapitalization' AS DOUBLE))
                         THEN TRY_CAST(doc -> 'General' ->> 'MarketCapitalization' AS DOUBLE) END,
                    CASE WHEN isfinite(TRY_CAST(doc -> 'Highlights' ->> 'MarketCapitalization' AS DOUBLE))
                         THEN TRY_CAST(doc -> 'Highlights' ->> 'MarketCapitalization' AS DOUBLE) END) / 1e6 AS market_cap_m,
           doc -> 'General' ->> 'Sector' AS sector, fetched_at, 1 AS is_new
    FROM docs
),
store AS (
    SELECT regexp_replace(upper(trim(ticker)), '\.AX$', '') AS ticker, market_cap_m, sector, fetched_at, 0 AS is_new
    FROM market_caps
)
SELECT ticker, market_cap_m, sector, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker
                                 ORDER BY fetched_at DESC NULLS LAST, is_new DESC, market_cap_m DESC NULLS LAST) AS pick
    FROM (SELECT * FROM store UNION ALL SELECT * FROM fresh)
) WHERE pick = 1
