WITH {{clean_panel}}
SELECT ticker, date,
       close / lag(close, 1) OVER w - 1 AS ret1,
       close / lag(close, 5) OVER w - 1 AS ret5
FROM panel
WINDOW w AS (PARTITION BY ticker ORDER BY date)
