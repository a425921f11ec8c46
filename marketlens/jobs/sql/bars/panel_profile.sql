WITH {{clean_panel}}
SELECT count(*) AS rows, count(DISTINCT ticker) AS tickers, max(date) AS last_date FROM panel
