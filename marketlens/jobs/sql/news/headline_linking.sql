WITH {{list_universe}},
texts AS (
    SELECT seq, regexp_replace(upper(coalesce(headline, '')), '[^A-Z0-9]', '', 'g') AS text FROM news_items
),
dictionary AS (
    SELECT ticker AS key, ticker, 'code' AS method FROM list_universe
    UNION
    SELECT key, ticker, 'alias' AS method FROM (
        SELECT regexp_replace(upper(alias), '[^A-Z0-9]', '', 'g') AS key, upper(trim(ticker)) AS ticker
        FROM ticker_aliases
    ) WHERE length(key) >= 3
)
SELECT t.seq, d.ticker, max(d.method) AS method
FROM texts t JOIN dictionary d ON strpos(t.text, d.key) > 0
GROUP BY t.seq, d.ticker
