WITH rows_by_source AS (
    SELECT regexp_replace(regexp_replace(upper(trim(ticker)), '\.(AX|ASX)$', ''), '[^A-Z0-9]', '', 'g') AS ticker,
           date, close,
           CASE WHEN starts_with(source_file, 'cache_') THEN 'cache' ELSE 'vendor' END AS source
    FROM price_bars
    WHERE ticker IS NOT NULL
),
best AS (
    SELECT ticker, min(CASE WHEN source = 'cache' THEN 0 ELSE 1 END) AS best_rank
    FROM rows_by_source GROUP BY ticker
)
SELECT r.ticker, r.date, r.close, r.source
FROM rows_by_source r JOIN best b ON r.ticker = b.ticker
WHERE (CASE WHEN r.source = 'cache' THEN 0 ELSE 1 END) = b.best_rank
