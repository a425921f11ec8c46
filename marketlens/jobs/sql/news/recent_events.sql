WITH {{news_as_of}}
SELECT n.seq, n.ticker, n.headline, n.ts
FROM news_items n, news_as_of a
WHERE n.ts IS NOT NULL AND n.ts >= a.t - INTERVAL 96 HOUR
