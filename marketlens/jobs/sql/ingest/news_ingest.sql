WITH {{payload_news}},
all_rows AS (
    SELECT ticker, headline, source, ts, url FROM news_items
    UNION ALL
    SELECT ticker, headline, coalesce(source, provider), ts, CAST(NULL AS VARCHAR) FROM payload_news
)
SELECT DISTINCT regexp_replace(upper(trim(ticker)), '\.AX$', '') AS ticker, trim(headline) AS headline, source, ts, url
FROM all_rows
WHERE headline IS NOT NULL AND length(trim(headline)) > 0
