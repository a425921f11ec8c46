WITH spellings AS (
    SELECT ticker AS raw FROM price_bars
    UNION SELECT ticker FROM market_caps
    UNION SELECT ticker FROM news_items
    UNION SELECT code FROM listings
    UNION SELECT ticker FROM daily_sentiment
    UNION SELECT symbol FROM trade_ticks
)
SELECT raw, regexp_replace(regexp_replace(upper(trim(raw)), '\.(AX|ASX|AU)$', ''), '[^A-Z0-9]', '', 'g') AS strict
FROM spellings WHERE raw IS NOT NULL
