WITH {{news_as_of}}, {{list_universe}}, {{strict_news}},
flagged AS (
    SELECT DISTINCT n.ticker FROM strict_news n, news_as_of a
    WHERE n.ts >= a.t - INTERVAL 48 HOUR AND n.ts <= a.t
)
SELECT u.ticker, CASE WHEN f.ticker IS NULL THEN 0 ELSE 1 END AS has_news
FROM list_universe u LEFT JOIN flagged f ON u.ticker = f.ticker
