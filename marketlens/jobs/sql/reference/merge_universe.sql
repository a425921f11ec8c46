WITH {{list_universe}},
listed AS (
    SELECT regexp_replace(regexp_replace(upper(trim(code)), '\.(AX|ASX)$', ''), '[^A-Z0-9]', '', 'g') AS ticker
    FROM listings WHERE isin IS NOT NULL
)
SELECT DISTINCT ticker FROM (SELECT ticker FROM listed UNION ALL SELECT ticker FROM list_universe)
WHERE length(ticker) BETWEEN 1 AND 10
