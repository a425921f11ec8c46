WITH {{clean_panel}}, {{latest_caps}}
SELECT p.ticker, p.close, c.market_cap_m, c.sector
FROM panel p LEFT JOIN latest_caps c ON p.ticker = c.ticker
WHERE p.date = (SELECT max(date) FROM panel)
