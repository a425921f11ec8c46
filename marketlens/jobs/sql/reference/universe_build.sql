WITH {{list_universe}},
candidates AS (
    SELECT ticker, 0 AS priority FROM list_universe
    UNION ALL
    SELECT regexp_replace(regexp_replace(upper(trim(code)), '\.(AX|ASX)$', ''), '[^A-Z0-9]', '', 'g'), 1 FROM listings
    UNION ALL
    SELECT regexp_replace(regexp_replace(upper(trim(ticker)), '\.(AX|ASX)$', ''), '[^A-Z0-9]', '', 'g'), 2 FROM price_bars
)
SELECT ticker, CASE min(priority) WHEN 0 THEN 'list' WHEN 1 THEN 'listing' ELSE 'bars' END AS source
FROM candidates
WHERE ticker IS NOT NULL AND length(ticker) BETWEEN 1 AND 10
GROUP BY ticker
