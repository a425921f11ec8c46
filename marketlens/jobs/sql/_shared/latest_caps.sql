-- Latest cap fetch per strict ticker, ties by higher cap; NaN caps read as null.
latest_caps AS (
    SELECT ticker, market_cap_m, sector FROM (
        SELECT ticker, market_cap_m, sector,
               row_number() OVER (PARTITION BY ticker
                                  ORDER BY fetched_at DESC, market_cap_m DESC NULLS LAST, sector DESC NULLS LAST,
                                           source DESC NULLS LAST) AS pick
        FROM (
            SELECT regexp_replace(regexp_replace(upper(trim(ticker)), '\.(AX|ASX)$', ''), '[^A-Z0-9]', '', 'g') AS ticker,
                   CASE WHEN isfinite(market_cap_m) THEN market_cap_m END AS market_cap_m,
                   sector, source, fetched_at
            FROM market_caps
        ) AS c
        WHERE ticker <> ''
    ) AS ranked
    WHERE pick = 1
)
