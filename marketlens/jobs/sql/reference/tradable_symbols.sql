WITH kept AS (
    SELECT regexp_replace(regexp_replace(upper(trim(code)), '\.(AX|ASX|AU)$', ''), '[^A-Z0-9]', '', 'g') AS ticker,
           name, type
    FROM listings
    WHERE type IS NOT NULL AND lower(trim(type)) IN ('common stock', 'etf', 'fund', 'reit', 'cefs')
)
SELECT ticker, name, type FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY name NULLS LAST, type NULLS LAST) AS pick
    FROM kept WHERE ticker IS NOT NULL AND ticker <> ''
) WHERE pick = 1
