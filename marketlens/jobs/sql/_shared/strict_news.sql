-- News rows with the strict ticker; rows without a ticker drop.
strict_news AS (
    SELECT * FROM (
        SELECT seq, regexp_replace(regexp_replace(upper(trim(ticker)), '\.(AX|ASX)$', ''), '[^A-Z0-9]', '', 'g') AS ticker,
               headline, source, ts, url, domain, feed, fetched_at
        FROM news_items
    ) AS n
    WHERE ticker IS NOT NULL AND ticker <> ''
)
