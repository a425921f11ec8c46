WITH {{clean_panel}},
n AS (SELECT ticker, date, close, lead(close) OVER (PARTITION BY ticker ORDER BY date) AS next_close FROM panel)
SELECT ticker, date, next_close,
       CASE WHEN next_close IS NULL THEN NULL ELSE CAST(next_close > close AS INTEGER) END AS y
FROM n
