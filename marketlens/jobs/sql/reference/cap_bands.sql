WITH caps AS (
    SELECT regexp_replace(upper(trim(ticker)), '\.AX$', '') AS ticker,
           CASE WHEN isfinite(market_cap_m) THEN market_cap_m END AS market_cap_m, sector, source, fetched_at
    FROM market_caps
),
latest AS (
    SELECT ticker, market_cap_m FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker
                                     ORDER BY fetched_at DESC, market_cap_m DESC NULLS LAST, sector DESC NULLS LAST,
                                              source DESC NULLS LAST) AS pick
        FROM caps WHERE ticker <> ''
    ) WHERE pick = 1
)
SELECT ticker, market_cap_m,
       CASE WHEN market_cap_m >= 5000 THEN 'Large-cap' WHEN market_cap_m >= 500 THEN 'Mid-cap'
            WHEN market_cap_m IS NOT NULL THEN 'Micro-cap' ELSE 'Unclassified' END AS band
FROM latest
