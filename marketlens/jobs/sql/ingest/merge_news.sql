WITH {{payload_news}}
SELECT DISTINCT * FROM (
    SELECT ticker, headline, source, ts, url, domain, feed FROM news_items
    UNION ALL
    SELECT ticker, headline, source, ts, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), provider FROM payload_news
)
